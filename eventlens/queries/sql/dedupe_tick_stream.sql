SELECT * FROM accepted_ticks QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq) = 1
