-- Compares the bars themselves, where the job compares digests. Holds for inputs on which no check stops a run.
WITH members AS (
    SELECT * FROM load_member_list WHERE (SELECT in_range FROM dq_member_count)
    UNION ALL BY NAME
    SELECT * FROM index_members WHERE NOT (SELECT in_range FROM dq_member_count)
),
backfilled AS ({{backfill_price_history index_members=members}}),
fetched AS ({{refresh_company_profiles index_members=members}}),
before AS (SELECT symbol, (sector, industry) AS class FROM index_members LEFT JOIN sector_map USING (symbol)),
after AS (
    SELECT symbol, (sector, industry) AS class
    FROM members LEFT JOIN ({{sector_map index_members=members company_profiles=fetched}}) USING (symbol)
), corrected AS (
    SELECT symbol, date_trunc('month', min(date))::DATE AS since
    FROM (SELECT symbol, date, open, high, low, close, volume FROM backfilled
          EXCEPT SELECT symbol, date, open, high, low, close, volume FROM clean_bars)
    WHERE date < (SELECT date_trunc('month', max(date) - 30) FROM silver_daily)
    GROUP BY symbol
)
SELECT symbol,
       CASE WHEN before.symbol IS NULL THEN 'joined' WHEN after.symbol IS NULL THEN 'left'
            WHEN before.class IS DISTINCT FROM after.class THEN 'reclassified'
            WHEN corrected.since IS NOT NULL THEN 'corrected' END AS reason,
       if(reason = 'corrected', corrected.since, NULL) AS since
FROM before FULL JOIN after USING (symbol) LEFT JOIN corrected USING (symbol)
WHERE reason IS NOT NULL
