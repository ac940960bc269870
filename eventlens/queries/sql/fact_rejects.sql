WITH judged AS (
    SELECT symbol,
           CASE WHEN date IS NULL THEN 'bad_date'
                WHEN seq < max(seq) OVER (PARTITION BY symbol, date) THEN 'superseded'
                WHEN sector IS NULL THEN 'not_member'
                WHEN symbol NOT IN (SELECT symbol FROM dim_company) THEN 'no_company'
                WHEN sector NOT IN (SELECT sector FROM dim_sector) THEN 'no_sector'
                ELSE 'loaded' END AS outcome
    FROM dated_history LEFT JOIN (SELECT DISTINCT symbol, sector FROM silver_daily) USING (symbol)
)
SELECT outcome, count(symbol) AS row_count, count(DISTINCT symbol) AS symbol_count
FROM (SELECT unnest(['bad_date', 'superseded', 'not_member', 'no_company', 'no_sector', 'loaded']) AS outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
