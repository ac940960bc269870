WITH latest AS (SELECT symbol, arg_max(close, date) AS close FROM silver_daily WHERE period = 'post' GROUP BY symbol)
SELECT row_number() OVER (ORDER BY c.symbol) AS company_sk, c.symbol, c.full_name, c.sector, c.industry, c.market_cap,
       c.impact_label, r.rank, r.performance_shift, r.post_cumulative_return_pct, r.pre_cumulative_return_pct,
       r.post_volatility, r.pre_volatility, r.post_avg_daily_return, f.pre_days, f.post_days,
       latest.close AS post_latest_close
FROM enrich_companies c
LEFT JOIN stock_ranking r ON r.symbol = c.symbol
LEFT JOIN stock_figures f ON f.symbol = c.symbol
LEFT JOIN latest ON latest.symbol = c.symbol
