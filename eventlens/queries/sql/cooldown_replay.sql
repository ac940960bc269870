WITH requested AS (SELECT seq, symbol, alert_type, raised_at AS ts FROM usable_requests),
judged AS (SELECT *, seq IN (SELECT seq FROM ({{sent_alerts raised_alerts=requested}})) AS sent FROM requested)
SELECT seq, symbol, alert_type, ts AS raised_at, sent,
       if(sent, NULL, max(seq) FILTER (sent) OVER (PARTITION BY symbol, alert_type ORDER BY seq)) AS blocked_by
FROM judged
