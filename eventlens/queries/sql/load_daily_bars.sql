WITH incoming AS (
    SELECT symbol, make_timestamp(epoch_us(bar_time))::DATE AS date,
           if(isfinite(open_price), open_price, NULL) AS open,
           if(isfinite(high_price), high_price, NULL) AS high,
           if(isfinite(low_price), low_price, NULL) AS low,
           if(isfinite(close_price), close_price, NULL) AS close,
           volume
    FROM recent_bars SEMI JOIN index_members USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC) = 1
)
SELECT *, date::VARCHAR AS date_string, date::VARCHAR || 'T00:00:00Z' AS date_time
FROM (SELECT * FROM incoming UNION ALL SELECT * FROM clean_bars ANTI JOIN incoming USING (symbol, date))
