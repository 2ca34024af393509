SELECT * FROM invoices ANTI JOIN invoice_changes USING (invoice_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, is_void) FROM {{stream_invoice_changes}} WHERE NOT is_void
