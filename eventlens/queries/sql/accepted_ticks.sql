SELECT seq, symbol, price, volume, ts FROM validate_tick_stream WHERE outcome = 'accepted'
