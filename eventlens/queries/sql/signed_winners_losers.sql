WITH placed AS (
    SELECT 'winner' AS side, row_number() OVER (ORDER BY performance_shift DESC, symbol)::INT AS position, symbol,
           performance_shift
    FROM dim_company WHERE performance_shift > 0
    UNION ALL
    SELECT 'loser', row_number() OVER (ORDER BY performance_shift, symbol DESC)::INT, symbol, performance_shift
    FROM dim_company WHERE performance_shift < 0
)
SELECT * FROM placed WHERE position <= 15
