WITH baselined AS {{history_months}}
SELECT * FROM {{spike_alert_rows}}
