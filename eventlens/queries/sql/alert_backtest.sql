SELECT r.ts::DATE AS day, r.sector, r.alert_type, count(*) AS raised, count(s.seq) AS sent,
       count(DISTINCT r.symbol) AS symbol_count,
       min(r.impact_pct) AS min_impact_pct, max(r.impact_pct) AS max_impact_pct
FROM raised_alerts r LEFT JOIN sent_alerts s ON s.seq = r.seq AND s.alert_type = r.alert_type
GROUP BY ALL
