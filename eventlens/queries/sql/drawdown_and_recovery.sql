WITH closes AS (SELECT * FROM silver_daily WHERE close > 0),
path AS (
    SELECT * FROM closes c
    WHERE period = 'post' OR date = (SELECT max(date) FROM closes WHERE symbol = c.symbol AND period = 'pre')
), peaks AS (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM path
), troughs AS (
    SELECT *, (close - peak) / peak * 100 AS fall FROM peaks WHERE close < peak
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall, date) = 1
)
SELECT s.symbol, s.sector, coalesce(fall, 0) AS max_drawdown_pct,
       (SELECT max(date) FROM path WHERE symbol = t.symbol AND date < t.date AND close = t.peak) AS peak_date,
       t.peak AS peak_close, t.date AS trough_date, t.close AS trough_close,
       (SELECT min(date) FROM path WHERE symbol = t.symbol AND date > t.date AND close >= t.peak) AS recovery_date
FROM (SELECT DISTINCT symbol, sector FROM closes WHERE period = 'post') s LEFT JOIN troughs t ON t.symbol = s.symbol
