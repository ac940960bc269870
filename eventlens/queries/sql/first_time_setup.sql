-- Holds for inputs on which no check stops the setup.
WITH members AS (SELECT * FROM load_member_list),
no_bars AS (SELECT * FROM clean_bars LIMIT 0),
no_profiles AS (SELECT * FROM company_profiles LIMIT 0),
backfilled AS ({{backfill_price_history index_members=members clean_bars=no_bars}}),
fetched AS ({{refresh_company_profiles index_members=members company_profiles=no_profiles}}),
loaded AS ({{load_daily_bars index_members=members clean_bars=backfilled}})
SELECT * FROM ({{dim_company index_members=members company_profiles=fetched clean_bars=loaded}})
