-- One alert for each day from `missed_month` through `span_end` of the rows of `spans`.
WITH days AS (
    SELECT s.canonical_vendor_id, coalesce(s.canonical_vendor_id, 'None') AS name, u.usual_day,
           unnest(generate_series(missed_month, span_end, INTERVAL 1 DAY))::DATE AS alert_date
    FROM spans s
    JOIN {{usual_billing_day}} u ON u.canonical_vendor_id IS NOT DISTINCT FROM s.canonical_vendor_id
)
SELECT alert_date,
       name || ' generally charges on ' || usual_day || ' of the each month invoices are sent. On '
           || alert_date || ' , an invoice from ' || name || ' was not recieved' AS alert_text,
       'no_invoice_recieved' AS alert_type, 'vendor' AS alert_location, 'None' AS invoice_id,
       canonical_vendor_id, usual_day
FROM days
