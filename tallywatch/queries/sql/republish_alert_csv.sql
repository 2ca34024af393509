WITH merged AS (SELECT * FROM {{merge_invoice_changes}})
SELECT * FROM (WITH invoices AS (SELECT * FROM merged) SELECT * FROM {{feed_rows}})
