SELECT t.symbol, ts::DATE AS date, count(*) AS tick_count, min(price) AS tick_low, max(price) AS tick_high,
       arg_max(price, ts) AS tick_close, b.symbol IS NOT NULL AS has_bar, b.close AS bar_close,
       (arg_max(price, ts) - b.close) / nullif(b.close, 0) * 100 AS close_gap_pct,
       if(low IS NULL OR high IS NULL, NULL, count(*) FILTER (price < low OR price > high)) AS ticks_outside
FROM dedupe_tick_stream t LEFT JOIN load_daily_bars b ON b.symbol = t.symbol AND b.date = ts::DATE
GROUP BY t.symbol, ts::DATE, b.symbol, b.close, low, high
