WITH versions AS (SELECT *, count(*) AS repeats FROM invoices GROUP BY ALL)
SELECT * EXCLUDE (repeats), (sum(repeats) OVER id)::BIGINT AS copies, count(*) OVER id AS versions
FROM versions
WHERE invoice_id IS NOT NULL
WINDOW id AS (PARTITION BY invoice_id)
QUALIFY 1 = row_number() OVER (
    id ORDER BY invoice_date DESC NULLS LAST, total_amount DESC NULLS LAST,
                due_date DESC NULLS LAST, period_start_date DESC NULLS LAST,
                period_end_date DESC NULLS LAST, canonical_vendor_id DESC NULLS LAST)
UNION ALL
SELECT *, 1 FROM versions WHERE invoice_id IS NULL
