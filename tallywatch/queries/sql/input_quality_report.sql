WITH invoice_checks AS (
    SELECT 'invoices' AS table_name, count(*) AS total_rows,
           count(*) - count(COLUMNS('(.*)')) AS "null_\1",
           count(*) FILTER (NOT isfinite(total_amount)) AS nonfinite_amount,
           count(*) FILTER (isfinite(total_amount) AND total_amount < 0) AS negative_amount,
           count(*) FILTER (period_end_date < period_start_date) AS period_reversed,
           count(*) - count(DISTINCT t) AS repeated_row,
           count(invoice_id) - count(DISTINCT invoice_id) AS repeated_id,
           count(*) FILTER (due_date < invoice_date) AS due_before_invoice,
           count(*) FILTER ((invoice_id IN (SELECT invoice_id FROM line_items)) IS NOT TRUE)
               AS no_lines
    FROM invoices t
), line_checks AS (
    SELECT 'line_items' AS table_name, count(*) AS total_rows,
           count(*) - count(COLUMNS('(.*)')) AS "null_\1",
           count(*) FILTER (NOT isfinite(total_amount)) AS nonfinite_amount,
           count(*) FILTER (isfinite(total_amount) AND total_amount < 0) AS negative_amount,
           count(*) FILTER (period_end_date < period_start_date) AS period_reversed,
           count(*) - count(DISTINCT t) AS repeated_row,
           count(line_item_id) - count(DISTINCT line_item_id) AS repeated_id,
           count(*) FILTER ((invoice_id IN (SELECT invoice_id FROM invoices)) IS NOT TRUE)
               AS no_invoice
    FROM line_items t
)
SELECT table_name, check_name, failed_rows, total_rows
FROM (UNPIVOT (SELECT * FROM invoice_checks UNION ALL BY NAME SELECT * FROM line_checks)
      ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE failed_rows)
