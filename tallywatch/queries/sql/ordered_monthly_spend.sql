SELECT canonical_vendor_id, month_start, date_trunc('quarter', month_start)::DATE AS quarter_start,
       year(month_start)::INT AS invoice_year, quarter(month_start)::INT AS invoice_quarter,
       month(month_start)::INT AS invoice_month, invoice_count, spend, last_invoice_date,
       row_number() OVER (ORDER BY canonical_vendor_id NULLS FIRST, month_start NULLS FIRST)
           AS report_position
FROM {{monthly_vendor_spend}}
