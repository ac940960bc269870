SELECT symbol, full_name, sector, industry, impact_label, string_split(impact_label, '_')[-1] AS tone,
       performance_shift, pre_cumulative_return_pct, post_cumulative_return_pct, price AS live_price
FROM dim_company LEFT JOIN latest_tick_stream USING (symbol)
WHERE symbol = 'ZUVAQO'
