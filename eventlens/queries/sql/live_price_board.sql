SELECT row_number() OVER (ORDER BY symbol)::INT AS position, symbol, price, volume, impact_pct, ts
FROM score_tick_stream SEMI JOIN latest_tick_stream USING (seq)
QUALIFY position <= 50
