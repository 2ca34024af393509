WITH made AS (
    SELECT * FROM invoice_changes WHERE changed_at::DATE <= DATE '2025-01-31'
), merged AS (
    WITH invoice_changes AS (SELECT * FROM made) SELECT * FROM {{merge_invoice_changes}}
)
SELECT * FROM (WITH invoices AS (SELECT * FROM merged) SELECT * FROM {{feed_rows}})
