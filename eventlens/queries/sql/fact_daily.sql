SELECT date_sk, company_sk, sector_sk, s.symbol, s.sector, s.date, d.period, week_key, open, high, low, close, volume,
       daily_return_pct, moving_avg_7d, moving_avg_30d
FROM silver_daily s
JOIN dim_company c ON c.symbol = s.symbol
JOIN dim_sector x ON x.sector = s.sector
JOIN dim_date d ON d.date = s.date
