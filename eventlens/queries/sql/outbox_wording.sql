-- The messages of the requests that are sent, without the free-form description.
SELECT seq, raised_at, symbol, alert_type, title, color, fields
FROM cooldown_replay JOIN alert_wording USING (seq)
WHERE sent
