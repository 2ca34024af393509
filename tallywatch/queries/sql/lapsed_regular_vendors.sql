WITH known AS (
    SELECT * FROM invoices WHERE invoice_date <= DATE '2024-12-31'
)
SELECT * FROM (
    WITH invoices AS (SELECT * FROM known)
    SELECT r.canonical_vendor_id, run_months, max(last_date) AS last_invoice_date,
           (DATE '2024-12-31' - max(last_date))::INT AS silent_days, sum(cents) / 100 AS run_spend
    FROM {{monthly_billing_runs}} r
    JOIN {{vendor_months}} m ON m.vendor IS NOT DISTINCT FROM r.canonical_vendor_id
                            AND month_start >= run_start
    WHERE next_billed_month IS NULL AND run_months >= 4 AND run_end < DATE '2024-12-01'
    GROUP BY ALL
)
