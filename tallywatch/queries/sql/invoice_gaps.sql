WITH linked AS (
    SELECT invoice_id, canonical_vendor_id, invoice_date,
           lag(invoice_date) OVER (PARTITION BY canonical_vendor_id
                                   ORDER BY invoice_date NULLS FIRST, invoice_id NULLS LAST)
               AS previous_date
    FROM invoices
)
SELECT *, (invoice_date - previous_date)::INT AS gap_days, round(gap_days / 30)::INT AS gap_months
FROM linked
