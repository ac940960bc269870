WITH based AS (
    SELECT t.*, coalesce(b.base_price, first(price) OVER (PARTITION BY t.symbol ORDER BY seq)) AS base_price,
           baseline_volume, coalesce(sector, 'Unknown') AS sector, coalesce(impact_label, 'unknown') AS impact_label
    FROM accepted_ticks t LEFT JOIN live_baselines b ON b.symbol = t.symbol
), moved AS (
    SELECT *, if(base_price > 0, (price - base_price) / base_price * 100, 0) AS impact FROM based
), raised AS (
    SELECT *, impact::VARCHAR::DECIMAL(38, 22) * 10000 AS units, list_filter([
        CASE WHEN impact >= 10 THEN 'alert_extreme_up' WHEN impact >= 5 THEN 'alert_spike' END,
        CASE WHEN impact <= -10 THEN 'alert_extreme_down' WHEN impact <= -5 THEN 'alert_crash' END,
        CASE WHEN impact <= -5 AND impact_label IN ('negative', 'strong_negative') THEN 'alert_event_sensitive' END,
        CASE WHEN volume >= 2 * baseline_volume THEN 'alert_volume_spike' END
    ], lambda alert: alert IS NOT NULL) AS alerts
    FROM moved
)
SELECT * EXCLUDE (impact, units, alerts),
       if(abs(units) % 2 = 0.5, trunc(units), round(units))::DOUBLE / 1e4 AS impact_pct,
       if(alerts = [], ['normal'], alerts) AS alert_types, coalesce(alerts[1], 'normal') AS status
FROM raised
