SELECT invoice_id, count(*) AS line_count, max(period_end_date) AS latest_line_end
FROM line_items
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
