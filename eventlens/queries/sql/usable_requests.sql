SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(raised_at)) AS raised_at)
FROM alert_requests
WHERE isfinite(price) AND isfinite(impact_pct)
