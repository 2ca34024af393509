WITH prices AS (
    SELECT vendor, item, month_start,
           list(max(cents)) OVER (PARTITION BY vendor, item ORDER BY month_start
                                  ROWS BETWEEN 3 PRECEDING AND 1 FOLLOWING) AS p,
           arg_max(max(cents), month_start) OVER (PARTITION BY vendor, item) AS latest
    FROM {{billed_lines}}
    WHERE item IS NOT NULL AND cents > 0
    GROUP BY vendor, item, month_start
)
SELECT vendor AS canonical_vendor_id, item AS canonical_line_item_id, month_start,
       p[3] / 100 AS old_price, p[4] / 100 AS new_price,
       (p[4] - p[3]) * 100 / p[3] AS increase_percent, latest / 100 AS latest_price
FROM prices
WHERE p[1] = p[2] AND p[2] = p[3] AND p[3] < p[4] AND p[4] = p[5]
