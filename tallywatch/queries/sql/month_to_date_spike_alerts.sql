WITH days AS (
    SELECT DISTINCT vendor, month_start, invoice_date,
           sum(cents) OVER (PARTITION BY vendor, month_start ORDER BY invoice_date) AS cents
    FROM {{priced_invoices}}
    WHERE cents IS NOT NULL
), baselined AS (
    SELECT d.vendor, d.month_start, d.invoice_date, d.cents,
           sum(e.cents) AS total, count(e.cents) AS n
    FROM days d
    JOIN {{vendor_months}} e ON e.vendor IS NOT DISTINCT FROM d.vendor
                            AND date_diff('month', e.month_start, d.month_start) BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT vendor AS canonical_vendor_id, month_start, min(invoice_date) AS alert_date,
       arg_min(cents, invoice_date) / 100 AS spend_to_date, min(total / (100 * n)) AS baseline
FROM baselined
WHERE {{is_spike}}
GROUP BY vendor, month_start
