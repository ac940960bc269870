WITH cells AS (
    SELECT *, (SELECT list(DISTINCT sector ORDER BY sector) FROM weekly_sector_series) AS sectors
    FROM weekly_sector_series
)
SELECT week_key, week_start, sectors,
       max(avg_return) FILTER (sector = sectors[1]) AS return_1,
       max(avg_return) FILTER (sector = sectors[2]) AS return_2,
       max(avg_return) FILTER (sector = sectors[3]) AS return_3,
       max(avg_return) FILTER (sector = sectors[4]) AS return_4,
       max(avg_return) FILTER (sector = sectors[5]) AS return_5
FROM cells
GROUP BY week_key, week_start, sectors
