SELECT symbol, coalesce(t.price, intraday_close, post_latest_close, daily_close) AS price,
       CASE WHEN t.price IS NOT NULL THEN 'live'
            WHEN intraday_close IS NOT NULL THEN 'intraday'
            WHEN post_latest_close IS NOT NULL THEN 'post_close'
            WHEN daily_close IS NOT NULL THEN 'daily' END AS source
FROM dim_company LEFT JOIN latest_tick_stream t USING (symbol) LEFT JOIN last_valid_close USING (symbol)
