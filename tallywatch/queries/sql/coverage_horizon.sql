SELECT i.*, count(l.invoice_id) AS line_count, max(l.period_end_date) AS latest_line_end,
       greatest(i.period_end_date, latest_line_end) AS coverage_end,
       (coverage_end - i.invoice_date)::INT AS days_ahead
FROM (SELECT DISTINCT invoice_id, canonical_vendor_id, invoice_date, period_end_date
      FROM invoices) i
LEFT JOIN line_items l ON l.invoice_id = i.invoice_id
GROUP BY i.invoice_id, i.canonical_vendor_id, i.invoice_date, i.period_end_date
