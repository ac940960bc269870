-- The validity report without its examples.
WITH breaches(table_name, field, breach) AS (
    SELECT 'price_history', 'close_price', close_price < 0 FROM price_history
    UNION ALL SELECT 'price_history', 'volume', volume < 0 FROM price_history
    UNION ALL SELECT 'price_history', 'year', year(date) NOT BETWEEN 2020 AND 2030 FROM dated_history
    UNION ALL SELECT 'trade_ticks', 'price', price < 0 FROM trade_ticks
)
SELECT table_name, field, count(breach) AS checked, count(*) FILTER (breach) AS invalid,
       if(invalid > 0, 'WARNING', 'INFO') AS severity
FROM breaches
GROUP BY table_name, field
