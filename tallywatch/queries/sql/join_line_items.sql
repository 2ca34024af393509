SELECT i.*, l.line_item_id, l.period_start_date AS line_period_start_date,
       l.period_end_date AS line_period_end_date, l.total_amount AS line_total_amount,
       l.canonical_line_item_id
FROM invoices i
LEFT JOIN line_items l ON l.invoice_id = i.invoice_id
