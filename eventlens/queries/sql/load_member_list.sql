WITH stripped AS (
    SELECT * REPLACE (regexp_replace(replace(symbol, '.', '-'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS symbol)
    FROM member_listing
)
SELECT symbol, security_name AS company_name, gics_sector, gics_sub_industry, headquarters_location AS headquarters
FROM stripped
WHERE symbol != '' AND regexp_matches(gics_sector, '[^\t-\r\x85\pZ]')
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq) = 1
