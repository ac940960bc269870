WITH newest AS (
    SELECT if(status LIKE 'alert_extreme%', 'critical', 'warning') AS tier, symbol
    FROM recent_alerts
    WHERE status != 'alert_volume_spike'
    QUALIFY row_number() OVER (PARTITION BY tier ORDER BY position) <= 4
)
SELECT tier, list(DISTINCT symbol ORDER BY symbol) AS symbols FROM newest GROUP BY tier ORDER BY tier LIMIT 1
