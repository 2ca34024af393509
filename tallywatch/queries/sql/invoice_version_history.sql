WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at, change_id) AS version
    FROM (SELECT DISTINCT * FROM invoice_changes)
), versions AS (
    SELECT DISTINCT *, 0 AS version, false AS is_void FROM invoices WHERE invoice_id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM changes
)
SELECT v.invoice_id, v.invoice_date, v.due_date, v.period_start_date, v.period_end_date,
       v.total_amount, v.canonical_vendor_id, v.version::INT AS version, v.change_id, v.is_void,
       v.changed_at AS valid_from, n.changed_at AS valid_to,
       n.changed_at IS NULL AND NOT v.is_void AS is_current
FROM versions v
LEFT JOIN changes n ON n.invoice_id = v.invoice_id AND n.version = v.version + 1
