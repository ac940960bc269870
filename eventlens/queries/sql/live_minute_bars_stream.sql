SELECT symbol, ts - to_seconds(second(ts)) AS bar_time, arg_min(price, ts) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, ts) AS close, sum(volume) AS volume, count(*) AS tick_count
FROM dedupe_tick_stream
GROUP BY ALL
