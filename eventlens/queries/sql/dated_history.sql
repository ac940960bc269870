-- The raw bar history with each row's readable day, if it has one.
SELECT *,
       CASE WHEN regexp_full_match(bar_date[1:10], '\d{4}-\d{1,2}-\d{1,2}') AND bar_date NOT LIKE '0000%'
            THEN try_cast(bar_date[1:10] AS DATE) END AS date
FROM price_history
