SELECT seq, alert_type, symbol, ts, price, volume, impact_pct, baseline_volume, sector, impact_label FROM sent_alerts
