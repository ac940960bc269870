SELECT t.symbol, count(p.seq) AS published, count(*) - count(p.seq) AS dropped,
       coalesce(sum(p.volume), 0) AS published_volume,
       coalesce(sum(t.volume) FILTER (p.seq IS NULL), 0) AS lost_volume,
       arg_max(p.received_at, p.seq) AS last_published_at
FROM flatten_frames_stream t LEFT JOIN throttled_trades p ON p.seq = t.seq AND p.pos = t.pos
GROUP BY t.symbol
