WITH answers AS (
    SELECT symbol, fetched_at, body
    FROM profile_responses
    WHERE symbol IN (SELECT symbol FROM stale_profiles) AND if(json_valid(body), json_type(body) = 'OBJECT', false)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1
)
SELECT symbol,
       if(json_type(body, '$.longName') = 'VARCHAR', body ->> 'longName', NULL) AS full_name,
       if(json_type(body, '$.sector') = 'VARCHAR', body ->> 'sector', NULL) AS sector,
       if(json_type(body, '$.industry') = 'VARCHAR', body ->> 'industry', NULL) AS industry,
       if(json_type(body, '$.marketCap') LIKE '%BIGINT', try_cast(body ->> 'marketCap' AS BIGINT), NULL) AS market_cap,
       if(json_type(body, '$.longBusinessSummary') = 'VARCHAR', body ->> 'longBusinessSummary', NULL)
           AS business_summary,
       strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d %H:%M:%S') AS updated_at,
       true AS refreshed
FROM answers
UNION ALL BY NAME
SELECT *, false AS refreshed FROM company_profiles ANTI JOIN answers USING (symbol)
