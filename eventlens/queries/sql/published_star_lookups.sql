-- Holds for inputs on which no check blocks the star.
WITH searched AS (
    SELECT upper(regexp_replace(symbol, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS symbol FROM member_listing
), points AS (
    SELECT symbol, date, 'pre' AS series, pre_close AS value FROM aligned_period_series
    UNION ALL
    SELECT symbol, date, 'post', post_close FROM aligned_period_series
)
SELECT 'price' AS chart, symbol AS name, series, date, value, impact_label, performance_shift AS shift
FROM points JOIN dim_company USING (symbol)
WHERE value IS NOT NULL AND symbol != '' AND symbol IN (SELECT symbol FROM searched)
UNION ALL
SELECT 'trend', sector, week_key, week_start, avg_daily_return_pct, impact_label, median_performance_shift
FROM weekly_sector_performance
JOIN (SELECT DISTINCT week_key, date_trunc('week', date)::DATE AS week_start FROM dim_date) USING (week_key)
JOIN dim_sector USING (sector)
WHERE sector IN ('Technology', 'Energy', 'Retail', 'Mining', 'Media', 'Medicine', 'Nowhere')
