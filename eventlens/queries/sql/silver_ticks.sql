SELECT seq, t.symbol, tick_time,
       if(isfinite(price), price, NULL) AS price, if(isfinite(volume), volume, NULL) AS volume,
       coalesce(m.sector, 'Unknown') AS sector, if(m.sector IS NULL, 'Unknown', m.industry) AS industry,
       coalesce(i.impact_label, 'unknown') AS impact_label
FROM trade_ticks t
LEFT JOIN sector_map m ON m.symbol = t.symbol
LEFT JOIN sector_impact i ON i.sector = coalesce(m.sector, 'Unknown')
QUALIFY row_number() OVER (PARTITION BY t.symbol, tick_time ORDER BY seq) = 1
