WITH months AS (
    SELECT vendor, item, max(invoice_date) AS last_date, sum(cents) AS cents
    FROM {{billed_lines}}
    GROUP BY vendor, item, month_start
), baselined AS (
    SELECT m.vendor, m.item, m.last_date, m.cents, sum(e.cents) AS total, count(e.cents) AS n
    FROM months m
    JOIN months e ON e.vendor IS NOT DISTINCT FROM m.vendor AND e.item IS NOT DISTINCT FROM m.item
                 AND m.last_date - e.last_date BETWEEN 0 AND 365
    GROUP BY ALL
)
SELECT vendor AS canonical_vendor_id, item AS canonical_line_item_id, last_date AS alert_date,
       cents / 100 AS spend, total / (100 * n) AS baseline
FROM baselined
WHERE {{is_spike}}
