-- The referential report without its examples.
WITH symbols(table_name, symbol) AS (
    SELECT 'price_history', symbol FROM price_history
    UNION SELECT 'recent_bars', symbol FROM recent_bars
    UNION SELECT 'company_profiles', symbol FROM company_profiles
    UNION SELECT 'trade_ticks', symbol FROM trade_ticks
), counted AS (
    SELECT table_name, count(*) FILTER (symbol NOT IN (SELECT symbol FROM index_members)) AS orphan_count,
           (SELECT count(*) FROM index_members) AS reference_count
    FROM symbols
    GROUP BY table_name
)
SELECT *, if(orphan_count > 0, 'WARNING', 'INFO') AS severity FROM counted WHERE reference_count > 0
