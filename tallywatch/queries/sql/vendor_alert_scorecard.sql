WITH vendors AS (
    SELECT vendor, count(*) AS invoice_count, sum(cents) / 100 AS total_spend
    FROM {{priced_invoices}}
    GROUP BY vendor
)
SELECT vendor AS canonical_vendor_id, invoice_count, total_spend,
       count(*) FILTER (alert_type = 'vendor_not_seen_in_a_while') AS gap_alerts,
       count(*) FILTER (alert_type = 'accrual_alert') AS accrual_alerts,
       count(*) FILTER (alert_type = 'large_month_increase_mtd') AS spike_alerts,
       count(DISTINCT date_trunc('month', alert_date)) FILTER (alert_type = 'no_invoice_recieved')
           AS missed_months,
       max(alert_date) AS last_alert_date
FROM vendors
LEFT JOIN {{feed_rows}} a ON a.canonical_vendor_id IS NOT DISTINCT FROM vendor
GROUP BY vendor, invoice_count, total_spend
