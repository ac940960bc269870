SELECT date, period, round_even(sum(round(daily_return_pct * 1e4)::HUGEINT) / count(*), 0) / 1e4 AS market_avg_return
FROM fact_daily
WHERE daily_return_pct IS NOT NULL
GROUP BY date, period
