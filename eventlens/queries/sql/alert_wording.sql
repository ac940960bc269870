-- Every request's message, without the free-form description.
WITH styles(alert_type, title, color) AS (
    VALUES ('alert_extreme_up', 'Extreme Spike', '0x16A34A'),
           ('alert_spike', 'Price Spike', '0x22C55E'),
           ('alert_extreme_down', 'Extreme Crash', '0x991B1B'),
           ('alert_crash', 'Price Drop', '0xEF4444'),
           ('alert_event_sensitive', 'Event-Sensitive', '0xF97316'),
           ('alert_volume_spike', 'Volume Spike', '0xA855F7')
)
SELECT seq, coalesce(title, alert_type) AS title, coalesce(color, '0x6B7280')::INT AS color,
       list_filter([
           {'name': 'Symbol', 'value': '**' || symbol || '**'},
           {'name': 'Price', 'value': printf('$%.2f', price + 0)},
           {'name': 'Impact', 'value': printf('%+.2f%%', impact_pct + 0)},
           {'name': 'Sector', 'value': nullif(sector, '')},
           {'name': 'Event Impact', 'value': nullif(impact_label, '')},
           {'name': 'Volume', 'value': CASE WHEN isfinite(volume) AND isfinite(baseline_volume) AND baseline_volume != 0
               THEN printf('%,d (%.1f× baseline)', trunc(volume)::BIGINT, volume / baseline_volume + 0) END}
       ], lambda field: field.value IS NOT NULL) AS fields
FROM usable_requests LEFT JOIN styles USING (alert_type)
