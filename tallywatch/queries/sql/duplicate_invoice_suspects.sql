WITH bills AS (
    SELECT vendor, cents, invoice_id, min(invoice_date) AS day
    FROM {{priced_invoices}}
    WHERE invoice_id IS NOT NULL AND cents > 0
    GROUP BY ALL
)
SELECT b.vendor AS canonical_vendor_id, b.cents / 100 AS amount, b.invoice_id,
       b.day AS invoice_date, count(*) AS earlier_matches,
       first(e.invoice_id ORDER BY e.day, e.invoice_id) AS first_match_id,
       min(e.day) AS first_match_date
FROM bills b
JOIN bills e ON e.vendor = b.vendor AND e.cents = b.cents AND b.day - e.day BETWEEN 0 AND 6
            AND (e.day < b.day OR e.invoice_id < b.invoice_id)
GROUP BY b.vendor, b.cents, b.invoice_id, b.day
