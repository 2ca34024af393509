WITH spikes AS (
    SELECT s.vendor, s.month_start, max(e.month_start) AS month_before
    FROM {{trailing_spikes}} s
    LEFT JOIN {{vendor_months}} e ON e.vendor IS NOT DISTINCT FROM s.vendor
                                 AND e.month_start < s.month_start
    GROUP BY ALL
), products AS (
    SELECT s.vendor, s.month_start, item,
           coalesce(sum(cents) FILTER (l.month_start = s.month_start), 0) AS now,
           coalesce(sum(cents) FILTER (l.month_start = month_before), 0) AS was
    FROM spikes s
    JOIN {{billed_lines}} l ON l.vendor IS NOT DISTINCT FROM s.vendor
    GROUP BY ALL
)
SELECT vendor AS canonical_vendor_id, month_start,
       row_number() OVER (PARTITION BY vendor, month_start
                          ORDER BY now - was DESC, item NULLS LAST)::INT AS driver_rank,
       item AS canonical_line_item_id, now / 100 AS item_spend, was / 100 AS previous_spend,
       (now - was) / 100 AS increase
FROM products
WHERE now > was
QUALIFY driver_rank <= 3
