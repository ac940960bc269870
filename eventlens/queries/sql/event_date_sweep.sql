-- Each event date gets its own copy of every stock and sector, told apart by a prefix.
WITH dates AS (SELECT generate_series(DATE '2025-10-01', DATE '2026-03-01', INTERVAL 1 MONTH)::DATE[] AS days),
copies AS (SELECT *, unnest((SELECT days FROM dates)) AS event_date FROM silver_daily),
split AS (
    SELECT * REPLACE (event_date || symbol AS symbol, event_date || sector AS sector,
                      if(date >= event_date, 'post', 'pre') AS period)
    FROM copies
)
SELECT sector[1:10]::DATE AS event_date, * REPLACE (sector[11:] AS sector)
FROM ({{sector_impact silver_daily=split}})
