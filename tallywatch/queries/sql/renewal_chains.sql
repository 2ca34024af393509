WITH RECURSIVE periods AS (
    SELECT DISTINCT canonical_vendor_id AS vendor,
                    period_start_date AS starts, period_end_date AS ends
    FROM invoices
    WHERE starts <= ends
), linked AS (
    SELECT p.vendor, p.starts, p.ends, max(r.starts) AS renewed_start
    FROM periods p
    LEFT JOIN periods r ON r.vendor IS NOT DISTINCT FROM p.vendor AND r.ends = p.starts - 1
    GROUP BY ALL
), chains AS (
    SELECT vendor, starts, ends, starts AS origin_start, ends AS origin_end, 0 AS renewals
    FROM linked
    WHERE renewed_start IS NULL
    UNION ALL
    SELECT l.vendor, l.starts, l.ends, origin_start, origin_end, renewals + 1
    FROM chains c
    JOIN linked l ON l.vendor IS NOT DISTINCT FROM c.vendor
                 AND l.renewed_start = c.starts AND l.starts = c.ends + 1
)
SELECT vendor AS canonical_vendor_id, starts AS period_start_date, ends AS period_end_date,
       origin_start, origin_end, renewals
FROM chains
