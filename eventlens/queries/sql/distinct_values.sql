SELECT *, count(*) OVER (PARTITION BY kind) AS kind_count
FROM (
    SELECT 'date' AS kind, date::VARCHAR AS value FROM silver_daily
    UNION SELECT 'sector', sector FROM weekly_sector_performance
    UNION SELECT 'member_sector', gics_sector FROM index_members
    UNION SELECT 'live_symbol', symbol FROM accepted_ticks
)
