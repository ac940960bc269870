-- The raised alerts that pass the five-minute cooldown, found one after the other.
WITH RECURSIVE chain AS (
    SELECT symbol, alert_type, min(seq) AS seq, arg_min(ts, seq) AS ts FROM raised_alerts GROUP BY symbol, alert_type
    UNION ALL
    SELECT a.symbol, a.alert_type, min(a.seq), arg_min(a.ts, a.seq)
    FROM chain c JOIN raised_alerts a ON a.symbol = c.symbol AND a.alert_type = c.alert_type
    WHERE a.seq > c.seq AND a.ts >= c.ts + INTERVAL 300 SECOND
    GROUP BY a.symbol, a.alert_type
)
SELECT * FROM raised_alerts SEMI JOIN chain USING (symbol, alert_type, seq)
