WITH latest_volumes AS (
    SELECT symbol, volume FROM fact_daily WHERE volume > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 30
)
SELECT symbol, sector, impact_label, base_price, baseline_volume
FROM dim_company
LEFT JOIN (SELECT symbol, nullif(close, 0) AS base_price FROM fact_daily WHERE date = DATE '2024-12-31') USING (symbol)
LEFT JOIN (SELECT symbol, avg(volume) AS baseline_volume FROM latest_volumes GROUP BY symbol) USING (symbol)
