WITH headers AS (
    SELECT invoice_id, count(*) AS n, if(count(*) = 1, max(cents), NULL) AS cents
    FROM (SELECT DISTINCT * FROM {{priced_invoices}})
    GROUP BY invoice_id
), lines AS (
    SELECT invoice_id, count(*) AS n, sum(cents) AS cents
    FROM (SELECT DISTINCT * FROM {{priced_lines}})
    GROUP BY invoice_id
)
SELECT invoice_id, coalesce(h.n, 0) AS header_rows, coalesce(l.n, 0) AS line_rows,
       h.cents / 100 AS header_amount, l.cents / 100 AS line_amount,
       (h.cents - l.cents) / 100 AS difference,
       CASE WHEN h.n IS NULL THEN 'no_header'
            WHEN h.n > 1 THEN 'conflicting_headers'
            WHEN l.n IS NULL THEN 'no_lines'
            WHEN h.cents = l.cents THEN 'balanced'
            WHEN h.cents <> l.cents THEN 'mismatch'
            ELSE 'no_amount' END AS status
FROM headers h
FULL JOIN lines l USING (invoice_id)
WHERE invoice_id IS NOT NULL
