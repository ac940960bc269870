-- What the feed puts on the tick topic, without the JSON text.
SELECT seq, pos, symbol, price, volume, strftime(received_at, '%Y-%m-%d %H:%M:%S') AS tick_time
FROM throttled_trades SEMI JOIN watchlist USING (symbol)
