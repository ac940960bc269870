SELECT unnest(alert_types) AS alert_type, * EXCLUDE (alert_types, status)
FROM score_tick_stream
WHERE status != 'normal'
