WITH merged AS {{merge_invoice_changes}}
SELECT *
FROM (WITH invoices AS (SELECT * FROM merged) SELECT * FROM {{stream_monthly_vendor_spend}})
