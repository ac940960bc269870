SELECT week_key, week_start, sector, avg_daily_return_pct AS avg_return
FROM weekly_sector_performance
JOIN (SELECT DISTINCT week_key, date_trunc('week', date)::DATE AS week_start FROM dim_date) USING (week_key)
QUALIFY dense_rank() OVER (ORDER BY sector) <= 5
