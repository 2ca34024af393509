-- The alerts for the spikes among the rows of `baselined`.
SELECT last_date AS alert_date,
       'Monthly spend with ' || vendor || ' is $' || (excess // 100) || '.'
           || lpad((excess % 100)::VARCHAR, 2, '0') || ' (' || pct || '.0%) higher than average'
           AS alert_text,
       'large_month_increase_mtd' AS alert_type, 'vendor' AS alert_location, 'n/a' AS invoice_id,
       vendor AS canonical_vendor_id, cents / 100 AS spend, total / (100 * n) AS baseline
FROM {{spike_months}}
