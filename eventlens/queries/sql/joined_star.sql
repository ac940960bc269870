-- The fact with something from each of its three dimensions.
SELECT date_sk, company_sk, sector_sk, close, daily_return_pct, moving_avg_30d, d.week_key, d.period, c.symbol, rank,
       performance_shift, s.sector, s.impact_label
FROM fact_daily
JOIN dim_date d USING (date_sk)
JOIN dim_company c USING (company_sk)
JOIN dim_sector s USING (sector_sk)
