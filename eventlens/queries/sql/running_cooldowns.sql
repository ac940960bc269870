SELECT symbol, alert_type, max(raised_at) AS last_sent_at, last_sent_at + INTERVAL 300 SECOND AS quiet_until
FROM cooldown_replay
WHERE sent
GROUP BY symbol, alert_type
HAVING quiet_until > (SELECT max(raised_at) FROM usable_requests)
