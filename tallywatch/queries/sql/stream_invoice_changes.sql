SELECT *
FROM invoice_changes
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at DESC, change_id DESC) = 1
