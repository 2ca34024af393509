SELECT vendor AS canonical_vendor_id, month_start, cents / 100 AS spend,
       total / (100 * n) AS baseline, n::INT AS baseline_months
FROM {{history_months}}
