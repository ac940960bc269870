WITH live AS (
    SELECT symbol, full_name, performance_shift
    FROM dim_company
    WHERE symbol IN (SELECT symbol FROM accepted_ticks) OR NOT EXISTS (SELECT 1 FROM accepted_ticks)
), placed AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY performance_shift DESC NULLS LAST, symbol)::INT AS position, *
    FROM live
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY performance_shift NULLS LAST, symbol)::INT, * FROM live
)
SELECT placed.*, price, change_pct AS daily_change_pct
FROM placed JOIN display_prices USING (symbol) LEFT JOIN latest_daily_change USING (symbol)
WHERE position <= 10
