WITH daily AS (
    SELECT symbol, close_price AS daily_close, make_timestamp(epoch_us(bar_time)) AS daily_time
    FROM recent_bars WHERE isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC, seq DESC) = 1
), intraday AS (
    SELECT symbol, close_price AS intraday_close, make_timestamp(epoch_us(bar_time)) AS intraday_time
    FROM minute_bars WHERE isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC, seq DESC) = 1
)
SELECT * FROM daily FULL JOIN intraday USING (symbol)
