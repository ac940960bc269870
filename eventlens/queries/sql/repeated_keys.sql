-- The uniqueness report without its examples.
WITH keys(table_name, key_fields, n) AS (
    SELECT 'price_history', 'symbol+bar_date', count(*) FROM price_history GROUP BY symbol, bar_date
    UNION ALL SELECT 'recent_bars', 'symbol+bar_time', count(*) FROM recent_bars GROUP BY symbol, bar_time
    UNION ALL SELECT 'trade_ticks', 'symbol+tick_time', count(*) FROM trade_ticks GROUP BY symbol, tick_time
    UNION ALL SELECT 'member_listing', 'symbol', count(*) FROM member_listing GROUP BY symbol
    UNION ALL SELECT 'index_members', 'symbol', count(*) FROM index_members GROUP BY symbol
)
SELECT table_name, key_fields, sum(n)::BIGINT AS total, count(*) FILTER (n > 1) AS duplicate_groups,
       sum(n - 1)::BIGINT AS surplus_rows, if(max(n) > 1, 'CRITICAL', 'INFO') AS severity
FROM keys
GROUP BY table_name, key_fields
