WITH invoices AS {{read_invoices}}, line_items AS {{read_line_items}}
SELECT * FROM {{feed_rows}}
