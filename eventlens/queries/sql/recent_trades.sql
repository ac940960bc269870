SELECT row_number() OVER (ORDER BY ts DESC, seq DESC)::INT AS position, seq, symbol, price, impact_pct, ts
FROM score_tick_stream
QUALIFY position <= 10
