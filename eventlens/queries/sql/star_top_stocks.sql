WITH means AS (
    SELECT sector, period, symbol, avg(round(daily_return_pct * 1e4)) / 1e4 AS avg_return FROM fact_daily GROUP BY ALL
)
SELECT m.sector, period,
       row_number() OVER (PARTITION BY m.sector, period ORDER BY avg_return DESC NULLS LAST, symbol)::INT AS position,
       symbol, full_name, avg_return
FROM means m JOIN dim_company USING (symbol)
QUALIFY position <= 5
