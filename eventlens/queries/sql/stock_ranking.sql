SELECT row_number() OVER (ORDER BY post_cumulative_return_pct DESC, m.symbol) AS rank, m.symbol,
       if(p.symbol IS NULL, '', p.full_name) AS full_name, m.sector, m.industry, impact_label, performance_shift,
       post_cumulative_return_pct, pre_cumulative_return_pct, post_volatility, pre_volatility, post_avg_daily_return
FROM stock_metrics m LEFT JOIN company_profiles p ON p.symbol = m.symbol
WHERE post_cumulative_return_pct IS NOT NULL
