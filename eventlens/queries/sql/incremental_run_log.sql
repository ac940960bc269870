-- Holds for inputs on which no run is blocked by its checks.
WITH first_run AS (
    SELECT 1 AS run_no, NULL::DATE AS from_date, count(*) AS records_processed, count(*) AS inserted,
           0::BIGINT AS updated, max(date) AS last_processed_date
    FROM silver_daily
), second_run AS (
    SELECT 2, (SELECT last_processed_date - 30 FROM first_run), count(*), count(*) FILTER (o.symbol IS NULL),
           count(*) FILTER (o.symbol IS NOT NULL AND o IS DISTINCT FROM n), max(n.date) AS mark
    FROM reloaded_silver n LEFT JOIN silver_daily o ON o.symbol = n.symbol AND o.date = n.date
    WHERE n.date >= (SELECT last_processed_date - 30 FROM first_run)
), third_run AS (
    SELECT 3, (SELECT mark - 30 FROM second_run), count(*), 0, 0, max(date)
    FROM reloaded_silver
    WHERE date >= (SELECT mark - 30 FROM second_run)
)
SELECT * FROM first_run UNION ALL SELECT * FROM second_run UNION ALL SELECT * FROM third_run
