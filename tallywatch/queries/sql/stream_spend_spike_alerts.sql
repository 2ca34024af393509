SELECT vendor AS canonical_vendor_id, month_start, last_date AS alert_date, cents / 100 AS spend,
       total / (100 * n) AS baseline
FROM {{trailing_spikes}}
