SELECT row_number() OVER (ORDER BY date) AS position, date, close, period
FROM fact_daily
WHERE symbol = 'ZUVAQO' AND close IS NOT NULL
