SELECT invoice_id, canonical_vendor_id, invoice_date,
       date_trunc('month', invoice_date)::DATE AS month_start,
       date_trunc('quarter', invoice_date)::DATE AS quarter_start,
       year(invoice_date)::INT AS invoice_year, quarter(invoice_date)::INT AS invoice_quarter,
       month(invoice_date)::INT AS invoice_month
FROM invoices
