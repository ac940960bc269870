SELECT row_number() OVER (ORDER BY ts DESC, seq DESC)::INT AS position, seq, symbol, price, impact_pct, status,
       status[7:] AS alert_name, sector, ts
FROM score_tick_stream
WHERE status != 'normal'
QUALIFY position <= 20
