SELECT sector, week_key,
       round_even(sum(round(daily_return_pct * 1e4)::HUGEINT) / count(*), 0) / 1e4 AS avg_daily_return_pct,
       round_even(sum(round(close * 100)::HUGEINT) / count(*), 0) / 100 AS avg_close,
       count(*) AS data_points, arg_min(period, date) AS period
FROM fact_daily
WHERE daily_return_pct IS NOT NULL
GROUP BY sector, week_key
