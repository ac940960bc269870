WITH ordered AS (
    SELECT sector,
           list({'symbol': symbol, 'shift': performance_shift} ORDER BY performance_shift DESC, symbol) AS stocks
    FROM stock_figures
    WHERE performance_shift IS NOT NULL
    GROUP BY sector
)
SELECT i.*, coalesce(stocks[1:5], []) AS top_5_winners,
       coalesce(stocks[greatest(len(stocks) - 4, 1):], []) AS top_5_losers
FROM sector_impact i LEFT JOIN ordered USING (sector)
