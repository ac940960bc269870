WITH bars AS (SELECT symbol, date FROM silver_daily WHERE isodow(date) <= 5),
sessions AS (SELECT date, count(*) * 100 / max(count(*)) OVER () AS turnout FROM bars GROUP BY date),
steps AS (SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS last_before, date AS first_after FROM bars)
SELECT symbol, last_before, first_after, count(*)::INT AS missing_sessions, avg(coalesce(turnout, 0)) AS turnout_pct
FROM (SELECT *, last_before + unnest(range(1, first_after - last_before))::INT AS date FROM steps)
LEFT JOIN sessions USING (date)
WHERE isodow(date) <= 5
GROUP BY ALL
