WITH later AS (SELECT * FROM score_tick_stream SEMI JOIN dedupe_tick_stream USING (seq))
SELECT a.seq, a.alert_type, a.symbol, a.ts, a.price, count(t.ts) AS later_ticks,
       min(t.price) AS low_price, max(t.price) AS high_price, arg_max(t.price, t.ts) AS last_price,
       arg_max(list_contains(t.alert_types, a.alert_type), t.ts) AS still_holds,
       (last_price - a.price) / nullif(a.price, 0) * 100 AS change_pct
FROM sent_alerts a LEFT JOIN later t ON t.symbol = a.symbol AND t.ts > a.ts AND t.ts <= a.ts + INTERVAL 300 SECOND
GROUP BY a.seq, a.alert_type, a.symbol, a.ts, a.price
