SELECT * EXCLUDE (gap_months) FROM {{vendor_gap_alerts}}
