-- The checks of the daily table, graded 0 (passed), 1 (warning) or 2 (critical).
SELECT count(*) AS total,
       CASE WHEN count(*) = 0 THEN [2] ELSE list_transform(
           [count(*) - count(nullif(symbol, '')), count(*) - count(nullif(date::VARCHAR, '')), count(*) - count(close)],
           lambda missing: CASE WHEN missing = 0 THEN 0 WHEN missing * 20 > count(*) THEN 2 ELSE 1 END
       ) || [
           if(count(DISTINCT (symbol, date)) < count(*), 2, 0),
           if(bool_or(close < 0), 1, 0),
           if(bool_or(volume < 0), 1, 0)
       ] || if(
           EXISTS (SELECT 1 FROM index_members),
           [if(bool_or(symbol NOT IN (SELECT symbol FROM index_members)), 1, 0)],
           []
       ) END AS grades
FROM silver_daily
