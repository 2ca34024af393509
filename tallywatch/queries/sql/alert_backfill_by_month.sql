SELECT date_trunc('month', alert_date)::DATE AS alert_month, count(*) AS alerts,
       count(*) FILTER (alert_type = 'vendor_not_seen_in_a_while') AS gap_alerts,
       count(*) FILTER (alert_type = 'accrual_alert') AS accrual_alerts,
       count(*) FILTER (alert_type = 'large_month_increase_mtd') AS spike_alerts,
       count(*) FILTER (alert_type = 'no_invoice_recieved') AS missing_alerts,
       min(alert_date) AS first_alert_date, max(alert_date) AS last_alert_date
FROM {{feed_rows}}
GROUP BY alert_month
