SELECT 'market_kpis' AS dataset, count(*) AS row_count FROM market_kpis
UNION ALL SELECT 'headline_sectors', count(*) FROM headline_sectors
UNION ALL SELECT 'fair_winners', count(*) FROM fair_winners
UNION ALL SELECT 'sector_leaderboard', count(*) FROM sector_leaderboard
UNION ALL SELECT 'sector_drilldown', count(*) FROM sector_drilldown
UNION ALL SELECT 'top_movers', count(*) FROM top_movers
UNION ALL SELECT 'bridged_timeline', count(*) FROM bridged_timeline
UNION ALL SELECT 'weekly_sector_series', count(*) FROM weekly_sector_series
UNION ALL SELECT 'live_price_board', count(*) FROM live_price_board
UNION ALL SELECT 'recent_alerts', count(*) FROM recent_alerts
UNION ALL SELECT 'alert_digest', count(*) FROM alert_digest
