WITH counted(table_name, total, field, present) AS (
    SELECT 'price_history', count(*), unnest(['symbol', 'bar_date', 'close_price']),
           unnest([count(nullif(symbol, '')), count(nullif(bar_date, '')), count(close_price)])
    FROM price_history
    UNION ALL
    SELECT 'trade_ticks', count(*), unnest(['symbol', 'tick_time', 'price']),
           unnest([count(nullif(symbol, '')), count(nullif(tick_time, '')), count(price)])
    FROM trade_ticks
    UNION ALL
    SELECT 'company_profiles', count(*), unnest(['symbol', 'sector']),
           unnest([count(nullif(symbol, '')), count(nullif(sector, ''))])
    FROM company_profiles
    UNION ALL
    SELECT 'backfill_panels', count(*), 'bars', count(bars) FILTER (len(bars) > 0) FROM backfill_panels
)
SELECT table_name, field, total, total - present AS missing,
       CASE WHEN total = 0 OR missing * 20 > total THEN 'CRITICAL' WHEN missing > 0 THEN 'WARNING' ELSE 'INFO' END
           AS severity
FROM counted
