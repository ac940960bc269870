WITH texts(table_name, field, written) AS (
    SELECT 'price_history', 'bar_date', bar_date FROM price_history
    UNION SELECT 'trade_ticks', 'tick_time', tick_time FROM trade_ticks
    UNION SELECT 'company_profiles', 'updated_at', updated_at FROM company_profiles
), times AS (
    SELECT table_name, field,
           CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?)?')
                THEN try_cast(written[1:19] AS TIMESTAMP) END AS moment
    FROM texts
    UNION ALL SELECT 'minute_bars', 'bar_time', make_timestamp(epoch_us(bar_time)) FROM minute_bars
)
SELECT table_name, field, max(moment) AS latest,
       floor((epoch(TIMESTAMP '2026-04-29') - epoch(latest)) / 86400)::BIGINT AS age_days,
       if(age_days <= 7, 'INFO', 'WARNING') AS severity
FROM times
GROUP BY table_name, field
