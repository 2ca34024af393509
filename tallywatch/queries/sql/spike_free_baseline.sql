WITH RECURSIVE passes AS (
    SELECT vendor, list(cents) AS kept, count(*) AS months, 0 AS pass
    FROM {{vendor_months}}
    WHERE month_start IS NOT NULL AND cents IS NOT NULL
    GROUP BY vendor
    UNION ALL
    SELECT vendor, [cents FOR cents IN kept IF NOT {{is_spike}}] AS left_over, months, pass + 1
    FROM (SELECT *, list_sum(kept) AS total, len(kept) AS n FROM passes)
    WHERE len(left_over) < n
)
SELECT vendor AS canonical_vendor_id, list_sum(kept) / (100 * len(kept)) AS baseline,
       len(kept)::INT AS months_kept, (months - len(kept))::INT AS months_removed, pass AS rounds
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY vendor)
