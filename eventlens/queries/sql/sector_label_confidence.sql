WITH sorted AS (
    SELECT sector, count(*) AS n, list(performance_shift ORDER BY performance_shift) AS shifts
    FROM stock_figures WHERE performance_shift IS NOT NULL GROUP BY sector
), tails AS (
    SELECT sector, heads + 1 AS k,
           sum(exp(lgamma(n + 1) - lgamma(heads + 1) - lgamma(n - heads + 1) - n * ln(2)))
               OVER (PARTITION BY sector ORDER BY heads) AS chance
    FROM (SELECT sector, n, unnest(range(n)) AS heads FROM sorted)
), bounds AS (
    SELECT sector, n, [shifts[k], shifts[n + 1 - k]] AS ends
    FROM sorted LEFT JOIN (SELECT sector, max(k) AS k FROM tails WHERE chance <= 0.025 GROUP BY sector) USING (sector)
), labelled AS (
    SELECT *, list_transform(
        list_transform(ends, lambda shift: round_even(round(shift * 1e4) / 100, 0)),
        lambda cents: CASE WHEN cents >= 15 THEN 'strong_positive' WHEN cents >= 5 THEN 'positive'
                           WHEN cents >= -5 THEN 'neutral' WHEN cents >= -15 THEN 'negative'
                           WHEN cents < -15 THEN 'strong_negative' END) AS labels
    FROM bounds
)
SELECT sector, coalesce(n, 0) AS shift_count, median_performance_shift, impact_label,
       ends[1] AS shift_low, ends[2] AS shift_high, labels[1] AS label_low, labels[2] AS label_high,
       coalesce(labels[1] = labels[2], false) AS is_firm
FROM sector_impact LEFT JOIN labelled USING (sector)
