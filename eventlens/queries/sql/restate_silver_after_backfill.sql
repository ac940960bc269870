WITH patched AS (SELECT * FROM backfill_price_history),
changed AS (SELECT * FROM ({{silver_daily clean_bars=patched}}) EXCEPT SELECT * FROM silver_daily)
SELECT c.*, if(o.symbol IS NULL, 'insert', 'update') AS change
FROM changed c LEFT JOIN silver_daily o ON o.symbol = c.symbol AND o.date = c.date
