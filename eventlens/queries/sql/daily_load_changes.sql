WITH pulled AS (
    SELECT DISTINCT symbol, make_timestamp(epoch_us(bar_time))::DATE AS date
    FROM recent_bars SEMI JOIN index_members USING (symbol)
), compared AS (
    SELECT date, o.symbol IS NULL AS is_new, o.close IS NOT NULL AND n.close IS NULL AS erases,
           (n.open, n.high, n.low, n.close, n.volume) IS DISTINCT FROM (o.open, o.high, o.low, o.close, o.volume)
               AS differs
    FROM pulled JOIN load_daily_bars n USING (symbol, date) LEFT JOIN clean_bars o USING (symbol, date)
)
SELECT date, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new AND differs) AS updated,
       count(*) FILTER (NOT is_new AND NOT differs) AS unchanged, count(*) FILTER (erases) AS closes_erased
FROM compared
GROUP BY date
