WITH spelled AS (
    SELECT if(gics_sector = 'Financials', 'Financial Services', gics_sector) AS listed_sector, sector, source
    FROM index_members JOIN sector_map USING (symbol)
), totals AS (
    SELECT listed_sector, count(*) FILTER (source = 'profile') AS profiled,
           count(*) FILTER (source = 'member_list') AS affected
    FROM spelled
    GROUP BY listed_sector
), usual AS (
    SELECT listed_sector, sector AS profile_sector, count(*) AS agreeing
    FROM spelled
    WHERE source = 'profile'
    GROUP BY listed_sector, sector
    QUALIFY row_number() OVER (PARTITION BY listed_sector ORDER BY count(*) DESC, sector) = 1
)
SELECT * FROM usual JOIN totals USING (listed_sector) WHERE profile_sector != listed_sector
