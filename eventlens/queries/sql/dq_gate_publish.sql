WITH raw AS (SELECT symbol, bar_date AS date, close_price AS close, volume FROM price_history),
graded AS (
    SELECT 'raw' AS candidate, total, unnest(grades) AS grade FROM ({{daily_check_grades silver_daily=raw}})
    UNION ALL
    SELECT 'clean', total, unnest(grades) FROM daily_check_grades
)
SELECT candidate, count(*) FILTER (grade = 0) AS passed, count(*) FILTER (grade = 1) AS warnings,
       count(*) FILTER (grade = 2) AS critical, count(*) AS total_checks, critical = 0 AS published,
       if(published, max(total), 0) AS published_rows
FROM graded
GROUP BY candidate
