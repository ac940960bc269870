SELECT symbol, date,
       if(isfinite(open_price), open_price, NULL) AS open,
       if(isfinite(high_price), high_price, NULL) AS high,
       if(isfinite(low_price), low_price, NULL) AS low,
       if(isfinite(close_price), close_price, NULL) AS close,
       volume
FROM dated_history
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC) = 1
