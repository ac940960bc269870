WITH aged AS (
    SELECT m.symbol, p.symbol AS profiled, p.sector,
           try_strptime(p.updated_at, '%Y-%m-%d %H:%M:%S') AS parsed,
           if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = p.updated_at,
              floor((epoch(TIMESTAMP '2026-04-29') - epoch(parsed)) / 86400)::BIGINT, NULL) AS age
    FROM index_members m LEFT JOIN company_profiles p ON m.symbol = p.symbol
)
SELECT symbol,
       CASE WHEN profiled IS NULL THEN 'no_profile'
            WHEN coalesce(sector, '') = '' THEN 'no_sector'
            WHEN age IS NULL THEN 'bad_time'
            WHEN age >= 30 THEN 'old' END AS reason,
       if(reason = 'old', age, NULL) AS age_days
FROM aged
WHERE reason IS NOT NULL
