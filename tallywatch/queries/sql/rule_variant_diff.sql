WITH intended AS (
    SELECT * FROM {{spend_spike_alerts}}
    UNION ALL BY NAME
    SELECT * FROM {{missing_invoice_alerts}}
), as_written AS (
    SELECT * FROM {{spend_spike_alerts_all_history}}
    UNION ALL BY NAME
    SELECT * FROM {{missing_invoice_alerts_as_written}}
)
SELECT coalesce(i.alert_type, w.alert_type) AS alert_type,
       coalesce(i.canonical_vendor_id, w.canonical_vendor_id) AS canonical_vendor_id,
       coalesce(i.alert_date, w.alert_date) AS alert_date,
       CASE WHEN w.alert_type IS NULL THEN 'intended_only'
            WHEN i.alert_type IS NULL THEN 'as_written_only'
            ELSE 'text_differs' END AS difference,
       i.alert_text AS intended_text, w.alert_text AS as_written_text
FROM intended i
FULL JOIN as_written w ON w.alert_type = i.alert_type
                      AND w.canonical_vendor_id IS NOT DISTINCT FROM i.canonical_vendor_id
                      AND w.alert_date IS NOT DISTINCT FROM i.alert_date
WHERE i.alert_type IS NULL OR w.alert_type IS NULL OR i.alert_text IS DISTINCT FROM w.alert_text
