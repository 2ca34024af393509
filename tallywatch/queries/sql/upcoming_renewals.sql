WITH latest AS (
    SELECT DISTINCT ON (vendor, item) *
    FROM {{billed_lines}}
    WHERE item IS NOT NULL AND period_end_date IS NOT NULL AND invoice_date <= DATE '2024-12-31'
    ORDER BY vendor, item, period_end_date DESC, invoice_date, invoice_id
)
SELECT vendor AS canonical_vendor_id, canonical_line_item_id, period_end_date AS expires_on,
       (expires_on - DATE '2024-12-31')::INT AS days_left, invoice_id, invoice_date
FROM latest
WHERE days_left BETWEEN 0 AND 90 AND expires_on - invoice_date > 90
