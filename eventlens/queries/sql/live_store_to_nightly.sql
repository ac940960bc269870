-- Holds for inputs on which no check stops the night.
WITH reloaded AS (SELECT * FROM reloaded_silver), labels AS ({{sector_impact silver_daily=reloaded}})
SELECT seq, t.symbol, ts, price, volume,
       coalesce(m.sector, 'Unknown') AS sector, if(m.sector IS NULL, 'Unknown', m.industry) AS industry,
       coalesce(l.impact_label, 'unknown') AS impact_label
FROM tick_retention t
LEFT JOIN sector_map m ON m.symbol = t.symbol
LEFT JOIN labels l ON l.sector = coalesce(m.sector, 'Unknown')
QUALIFY row_number() OVER (PARTITION BY t.symbol, ts ORDER BY seq) = 1
