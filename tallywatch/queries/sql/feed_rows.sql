-- The alerts of the four rules, without ids.
SELECT * EXCLUDE (gap_days, gap_months) FROM {{vendor_gap_alerts}}
UNION ALL
SELECT * EXCLUDE (coverage_end, days_ahead) FROM {{accrual_alerts}}
UNION ALL
SELECT * EXCLUDE (spend, baseline) FROM {{spend_spike_alerts}}
UNION ALL
SELECT * EXCLUDE (usual_day) FROM {{missing_invoice_alerts}}
