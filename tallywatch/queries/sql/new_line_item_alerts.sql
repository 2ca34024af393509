WITH firsts AS (
    SELECT vendor, item, min(invoice_date) AS alert_date,
           first(invoice_id ORDER BY invoice_date, invoice_id) AS invoice_id
    FROM {{billed_lines}}
    WHERE item IS NOT NULL
    GROUP BY vendor, item
), vendors AS (
    SELECT canonical_vendor_id, min(invoice_date) AS vendor_since FROM invoices GROUP BY ALL
)
SELECT canonical_vendor_id, item AS canonical_line_item_id, alert_date, invoice_id, vendor_since
FROM firsts
JOIN vendors ON canonical_vendor_id IS NOT DISTINCT FROM vendor
WHERE alert_date - vendor_since > 90
