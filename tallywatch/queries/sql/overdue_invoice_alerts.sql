WITH known AS (
    SELECT vendor, month_start, min(invoice_date) AS first_date, max(invoice_date) AS last_date
    FROM {{priced_invoices}}
    WHERE invoice_date <= DATE '2024-12-31'
    GROUP BY ALL
), votes AS (
    SELECT vendor, (month_start + INTERVAL (ahead) MONTH)::DATE AS due_month,
           day(last_date)::INT AS usual_day, count(*) AS votes
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS ahead FROM known)
    GROUP BY ALL
), expected AS (
    SELECT vendor, due_month,
           least(due_month + first(usual_day ORDER BY votes DESC, usual_day) - 1,
                 last_day(due_month)) AS expected_date
    FROM votes
    WHERE due_month <= DATE '2024-12-01'
    GROUP BY vendor, due_month
    HAVING sum(votes) = 4
)
SELECT e.vendor AS canonical_vendor_id, expected_date, first_date AS arrived_on,
       (coalesce(first_date, last_day(due_month) + 1) - expected_date)::INT AS days_overdue
FROM expected e
LEFT JOIN known k ON k.vendor IS NOT DISTINCT FROM e.vendor AND k.month_start = due_month
WHERE first_date IS NULL OR first_date > expected_date
