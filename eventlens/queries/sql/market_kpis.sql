WITH shifts AS (SELECT sector, median_performance_shift AS shift FROM dim_sector)
SELECT (SELECT count(*) FROM dim_company) AS stock_count, count(*) AS sector_count,
       count(*) FILTER (shift > 0.05) AS sectors_up, count(*) FILTER (shift < -0.05) AS sectors_down,
       count(*) FILTER (shift > -0.05 AND shift < 0.05) AS sectors_flat,
       coalesce(first(sector ORDER BY shift DESC, sector), '-') AS best_sector, coalesce(max(shift), 0) AS best_shift,
       coalesce(last(sector ORDER BY shift DESC, sector), '-') AS worst_sector, coalesce(min(shift), 0) AS worst_shift
FROM shifts
