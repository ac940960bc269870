SELECT sector, row_number() OVER (PARTITION BY sector ORDER BY performance_shift DESC NULLS LAST, symbol) AS position,
       symbol, full_name, performance_shift, price
FROM dim_company JOIN display_prices USING (symbol)
