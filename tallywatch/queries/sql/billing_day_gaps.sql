-- Each billing day with the days since its vendor's previous one.
SELECT canonical_vendor_id, invoice_date, min(invoice_id) AS invoice_id,
       (invoice_date - lag(invoice_date)
            OVER (PARTITION BY canonical_vendor_id ORDER BY invoice_date))::INT AS gap_days
FROM invoices
WHERE invoice_date IS NOT NULL
GROUP BY canonical_vendor_id, invoice_date
