WITH frames AS (
    SELECT DISTINCT seq, received_at, if(json_valid(payload), payload, '{}') AS frame FROM trade_frames
), lists AS (
    SELECT seq, received_at, json_extract(frame, '$.data[*]') AS trades FROM frames WHERE (frame ->> 'type') = 'trade'
), elements AS (
    SELECT seq, generate_subscripts(trades, 1)::INT - 1 AS pos, received_at, unnest(trades) AS trade FROM lists
), typed AS (
    SELECT seq, pos, received_at, if(json_type(trade, '$.s') = 'VARCHAR', trade ->> 's', NULL) AS symbol,
           if(json_type(trade, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (trade ->> 'p')::DOUBLE, NULL) AS price,
           if(json_type(trade, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (trade ->> 'v')::DOUBLE, NULL) AS volume
    FROM elements
)
SELECT * REPLACE (if(isfinite(price), price, NULL) AS price, if(isfinite(volume), volume, NULL) AS volume,
                  make_timestamp(epoch_us(received_at)) AS received_at)
FROM typed
WHERE symbol != ''
