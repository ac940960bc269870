-- The trades that pass the five-second throttle, found one after the other.
WITH RECURSIVE chain AS (
    SELECT symbol, min({'seq': seq, 'pos': pos, 'time': received_at}) AS last FROM flatten_frames_stream GROUP BY symbol
    UNION ALL
    SELECT t.symbol, min({'seq': t.seq, 'pos': t.pos, 'time': t.received_at})
    FROM chain c JOIN flatten_frames_stream t ON t.symbol = c.symbol
    WHERE t.seq > c.last.seq AND t.received_at >= c.last.time + INTERVAL 5 SECOND
    GROUP BY t.symbol
)
SELECT t.* FROM flatten_frames_stream t SEMI JOIN chain c ON t.seq = c.last.seq AND t.pos = c.last.pos
