SELECT vendor AS canonical_vendor_id, month_start, invoice_count, cents / 100 AS spend,
       last_date AS last_invoice_date
FROM {{vendor_months}}
