WITH typed AS (
    SELECT seq, symbol, if(isfinite(price), price, NULL) AS price, if(isfinite(volume), volume, NULL) AS volume,
           try_strptime(tick_time, '%Y-%m-%d %H:%M:%S') AS parsed,
           if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = tick_time, parsed, NULL) AS ts
    FROM trade_ticks
)
SELECT seq, symbol, price, volume, ts,
       CASE WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
            WHEN price IS NULL THEN 'no_price'
            WHEN ts IS NULL THEN 'bad_time'
            ELSE 'accepted' END AS outcome
FROM typed
