-- The daily table as a full rebuild would give it after the recent bars are loaded.
WITH loaded AS (SELECT * FROM load_daily_bars)
SELECT * FROM ({{silver_daily clean_bars=loaded}})
