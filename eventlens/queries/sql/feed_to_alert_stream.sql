WITH fed AS (SELECT * FROM published_ticks)
SELECT seq, pos, alert_type, symbol, ts, a.price, a.volume, base_price, impact_pct, sector, impact_label
FROM ({{sent_alerts trade_ticks=fed}}) a JOIN fed USING (symbol, seq)
