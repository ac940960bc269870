SELECT sector, count(*) AS stock_count,
       coalesce(round_even(median(round(performance_shift * 1e4)) / 100, 0) / 100, 0) AS median_performance_shift,
       coalesce(round_even(avg(round(post_cumulative_return_pct * 100)), 0) / 100, 0) AS avg_post_cumulative_return,
       coalesce(round_even(avg(round(post_volatility * 1e4)) / 100, 0) / 100, 0) AS avg_post_volatility,
       CASE WHEN median_performance_shift >= 0.15 THEN 'strong_positive'
            WHEN median_performance_shift >= 0.05 THEN 'positive'
            WHEN median_performance_shift >= -0.05 THEN 'neutral'
            WHEN median_performance_shift >= -0.15 THEN 'negative'
            ELSE 'strong_negative' END AS impact_label
FROM stock_figures
GROUP BY sector
