-- Holds for inputs on which no run is blocked by its checks.
SELECT * FROM silver_daily WHERE date < (SELECT max(date) - 30 FROM silver_daily)
UNION ALL
SELECT * FROM reloaded_silver WHERE date >= (SELECT max(date) - 30 FROM silver_daily)
