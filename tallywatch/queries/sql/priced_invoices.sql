-- Invoices with their month and their amount in whole cents.
SELECT *, canonical_vendor_id AS vendor, date_trunc('month', invoice_date)::DATE AS month_start,
       CASE WHEN isfinite(total_amount)
            THEN (total_amount::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT END AS cents
FROM invoices
