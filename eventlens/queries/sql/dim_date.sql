SELECT DISTINCT strftime(date, '%Y%m%d')::INT AS date_sk, date, year(date)::INT AS year, month(date)::INT AS month,
       quarter(date)::INT AS quarter, dayname(date) AS day_of_week, isodow(date) > 5 AS is_weekend, period,
       strftime(date, '%Y-W%W') AS week_key
FROM silver_daily
