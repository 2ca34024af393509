-- Lines with the date and vendor of their earliest dated header.
SELECT l.*, h.vendor, h.invoice_date, h.month_start
FROM {{priced_lines}} l
JOIN (SELECT DISTINCT ON (invoice_id) *
      FROM {{priced_invoices}}
      WHERE invoice_date IS NOT NULL
      ORDER BY invoice_id, invoice_date, vendor NULLS LAST) h ON h.invoice_id = l.invoice_id
