WITH periods AS (
    SELECT * FROM (
        SELECT canonical_vendor_id AS vendor, period_start_date AS starts, period_end_date AS ends
        FROM invoices
        UNION
        SELECT canonical_vendor_id, l.period_start_date, l.period_end_date
        FROM invoices JOIN line_items l USING (invoice_id)
    )
    WHERE starts <= ends
)
SELECT p.vendor AS canonical_vendor_id, p.ends + 1 AS gap_start, min(n.starts) - 1 AS gap_end,
       (min(n.starts) - p.ends - 1)::INT AS gap_days
FROM (SELECT DISTINCT vendor, ends FROM periods) p
JOIN periods n ON n.vendor IS NOT DISTINCT FROM p.vendor AND n.ends > p.ends
GROUP BY p.vendor, p.ends
HAVING gap_days > 0
