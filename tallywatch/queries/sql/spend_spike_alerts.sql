WITH baselined AS {{trailing_months}}
SELECT * FROM {{spike_alert_rows}}
