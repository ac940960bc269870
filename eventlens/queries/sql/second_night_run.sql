-- A first build over the final members, bars and profiles. Holds for inputs on which no check stops the night.
WITH early AS (SELECT * FROM recent_bars WHERE bar_time < TIMESTAMP '2026-04-28'),
first_night AS (SELECT * EXCLUDE (date_string, date_time) FROM ({{load_daily_bars recent_bars=early}})),
members AS (
    SELECT * FROM load_member_list WHERE (SELECT in_range FROM dq_member_count)
    UNION ALL BY NAME
    SELECT * FROM index_members WHERE NOT (SELECT in_range FROM dq_member_count)
),
backfilled AS ({{backfill_price_history index_members=members clean_bars=first_night}}),
fetched AS ({{refresh_company_profiles index_members=members}}),
loaded AS ({{load_daily_bars index_members=members clean_bars=backfilled}})
SELECT * FROM ({{joined_star index_members=members company_profiles=fetched clean_bars=loaded}})
