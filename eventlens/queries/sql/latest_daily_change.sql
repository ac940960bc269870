WITH closes AS (
    SELECT symbol, make_timestamp(epoch_us(bar_time))::DATE AS last_date, arg_max(close_price, seq) AS last_close
    FROM recent_bars
    WHERE isfinite(close_price)
    GROUP BY ALL
)
SELECT *, lag(last_close) OVER (PARTITION BY symbol ORDER BY last_date) AS previous_close,
       (last_close / nullif(previous_close, 0) - 1) * 100 AS change_pct
FROM closes
QUALIFY last_date = max(last_date) OVER (PARTITION BY symbol) AND previous_close IS NOT NULL
