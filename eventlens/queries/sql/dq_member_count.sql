WITH counts AS (
    SELECT count(*) AS raw_rows,
           count(*) - count(*) FILTER (regexp_matches(symbol, '[^\t-\r\x85\pZ]')
                                       AND regexp_matches(gics_sector, '[^\t-\r\x85\pZ]')) AS blank_rows,
           (SELECT count(*) FROM load_member_list) AS kept_rows,
           (SELECT count(DISTINCT gics_sector) FROM load_member_list) AS sector_count,
           (SELECT (490 * count(*) + 499) // 500 FROM index_members) AS min_rows,
           (SELECT 520 * count(*) // 500 FROM index_members) AS max_rows
    FROM member_listing
)
SELECT raw_rows, blank_rows, raw_rows - blank_rows - kept_rows AS repeated_rows, kept_rows, sector_count, min_rows,
       max_rows, kept_rows BETWEEN min_rows AND max_rows AS in_range
FROM counts
