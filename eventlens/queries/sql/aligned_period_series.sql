SELECT symbol, date, if(period = 'pre', close, NULL) AS pre_close,
       CASE WHEN period = 'post'
              OR date = max(date) FILTER (period = 'pre') OVER stock AND bool_or(period = 'post') OVER stock
            THEN close END AS post_close
FROM fact_daily
WHERE close IS NOT NULL
WINDOW stock AS (PARTITION BY symbol)
