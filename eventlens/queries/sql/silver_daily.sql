WITH trends AS (
    SELECT *, lag(close) OVER days AS previous, row_number() OVER days AS n,
           avg(close) OVER (days ROWS 6 PRECEDING) AS mean_7, avg(close) OVER (days ROWS 29 PRECEDING) AS mean_30
    FROM clean_bars
    WHERE symbol IN (SELECT symbol FROM index_members) OR NOT EXISTS (SELECT 1 FROM index_members)
    WINDOW days AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date,
       round_even(open * 100, 0) / 100 AS open, round_even(high * 100, 0) / 100 AS high,
       round_even(low * 100, 0) / 100 AS low, round_even(t.close * 100, 0) / 100 AS close, volume,
       round_even(round((t.close - previous) / nullif(previous, 0) * 1e6, 8), 0) / 1e4 AS daily_return_pct,
       if(n >= 7, round_even(round(mean_7 * 100, 8), 0) / 100, NULL) AS moving_avg_7d,
       if(n >= 30, round_even(round(mean_30 * 100, 8), 0) / 100, NULL) AS moving_avg_30d,
       coalesce(m.sector, 'Unknown') AS sector, if(m.sector IS NULL, 'Unknown', m.industry) AS industry,
       if(date >= DATE '2026-01-01', 'post', 'pre') AS period
FROM trends t LEFT JOIN sector_map m USING (symbol)
