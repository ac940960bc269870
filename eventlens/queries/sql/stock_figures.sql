-- Each stock before and after the event. Returns are counted in whole ten-thousandths and closes in cents.
WITH periods AS (
    SELECT symbol, period, count(daily_return_pct) AS n,
           round_even(sum(round(daily_return_pct * 1e4)::HUGEINT) / count(daily_return_pct), 0) AS mean,
           round_even(round(stddev_samp(round(daily_return_pct * 1e4)), 8), 0) AS deviation,
           first(round(close * 100) ORDER BY date) AS opening, last(round(close * 100) ORDER BY date) AS closing,
           round_even((closing - opening) * 1e4 / nullif(opening, 0), 0) / 100 AS cumulative
    FROM silver_daily
    GROUP BY symbol, period
)
SELECT s.symbol, sector, industry, coalesce(a.n, 0) AS pre_days, coalesce(b.n, 0) AS post_days,
       a.mean / 1e4 AS pre_avg_daily_return, b.mean / 1e4 AS post_avg_daily_return,
       a.deviation / 1e4 AS pre_volatility, b.deviation / 1e4 AS post_volatility,
       a.cumulative AS pre_cumulative_return_pct, b.cumulative AS post_cumulative_return_pct,
       (b.mean - a.mean) / 1e4 AS performance_shift
FROM (SELECT DISTINCT symbol, sector, industry FROM silver_daily) s
LEFT JOIN periods a ON a.symbol = s.symbol AND a.period = 'pre'
LEFT JOIN periods b ON b.symbol = s.symbol AND b.period = 'post'
