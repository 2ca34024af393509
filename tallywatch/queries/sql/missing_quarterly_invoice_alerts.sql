WITH missed AS (
    SELECT q.canonical_vendor_id, missed_quarter, max(last_date) AS last_invoice_date
    FROM {{missed_quarters}} q
    JOIN {{vendor_months}} m ON m.vendor IS NOT DISTINCT FROM q.canonical_vendor_id
                            AND last_date < missed_quarter
    GROUP BY ALL
), days AS (
    SELECT *, unnest(range(missed_quarter, missed_quarter + INTERVAL 3 MONTH, INTERVAL 1 DAY))::DATE
                  AS alert_date
    FROM missed
)
SELECT d.canonical_vendor_id, alert_date, missed_quarter, last_invoice_date,
       (alert_date - last_invoice_date)::INT AS silent_days
FROM days d
ANTI JOIN {{missed_months}} m ON m.canonical_vendor_id IS NOT DISTINCT FROM d.canonical_vendor_id
                             AND missed_month = date_trunc('month', alert_date)
