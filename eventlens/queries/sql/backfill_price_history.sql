WITH elements AS (
    SELECT seq, panel_date, generate_subscripts(bars, 1) AS pos, unnest(bars) AS bar FROM backfill_panels
), incoming AS (
    SELECT bar.symbol, panel_date AS date,
           if(isfinite(bar.open_price), bar.open_price, NULL) AS open,
           if(isfinite(bar.high_price), bar.high_price, NULL) AS high,
           if(isfinite(bar.low_price), bar.low_price, NULL) AS low,
           if(isfinite(bar.close_price), bar.close_price, NULL) AS close,
           bar.volume, [1, seq, pos] AS turn
    FROM elements
    WHERE bar.symbol IN (SELECT symbol FROM index_members)
), layers AS (
    SELECT * FROM incoming WHERE coalesce(open, high, low, close, volume) IS NOT NULL
    UNION ALL
    SELECT *, [0] FROM clean_bars
)
-- arg_max passes over null values.
SELECT symbol, date, arg_max(open, turn) AS open, arg_max(high, turn) AS high, arg_max(low, turn) AS low,
       arg_max(close, turn) AS close, arg_max(volume, turn) AS volume
FROM layers
GROUP BY symbol, date
