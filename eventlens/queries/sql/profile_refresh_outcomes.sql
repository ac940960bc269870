SELECT symbol, reason, count(seq) AS answers,
       CASE WHEN symbol IN (SELECT symbol FROM refresh_company_profiles WHERE refreshed AND sector != '') THEN 'fetched'
            WHEN symbol IN (SELECT symbol FROM refresh_company_profiles WHERE refreshed) THEN 'fetched_without_sector'
            WHEN answers > 0 THEN 'broken'
            ELSE 'unanswered' END AS outcome
FROM stale_profiles LEFT JOIN profile_responses USING (symbol)
GROUP BY symbol, reason
