SELECT if(median_performance_shift > 0, 'up', 'down') AS side,
       row_number() OVER (PARTITION BY side ORDER BY abs(median_performance_shift) DESC, sector)::INT AS position,
       sector, median_performance_shift
FROM dim_sector
WHERE median_performance_shift != 0
QUALIFY position <= 2
