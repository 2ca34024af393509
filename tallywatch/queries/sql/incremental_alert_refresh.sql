WITH merged AS {{merge_invoice_changes}},
     old_feed AS {{feed_rows}},
     new_feed AS (WITH invoices AS (SELECT * FROM merged) SELECT * FROM {{feed_rows}})
SELECT 'raised' AS status, * FROM (SELECT * FROM new_feed EXCEPT SELECT * FROM old_feed)
UNION ALL
SELECT 'withdrawn', * FROM (SELECT * FROM old_feed EXCEPT SELECT * FROM new_feed)
