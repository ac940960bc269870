WITH shifts AS (SELECT *, median_performance_shift AS shift FROM dim_sector)
SELECT row_number() OVER (ORDER BY shift DESC, sector)::INT AS position, sector, median_performance_shift, stock_count,
       impact_label, coalesce(abs(shift) / nullif(max(abs(shift)) OVER (), 0) * 100, 0) AS strength_pct,
       CASE WHEN shift > 0.05 THEN 'up' WHEN shift < -0.05 THEN 'down' ELSE 'flat' END AS direction
FROM shifts
