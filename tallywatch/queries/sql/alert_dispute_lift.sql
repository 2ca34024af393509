WITH verdicts AS (
    SELECT DISTINCT ON (review_id) review_id, disputed, r.invoice_id, vendor, month_start
    FROM invoice_reviews r
    LEFT JOIN {{priced_invoices}} i ON i.invoice_id = r.invoice_id AND invoice_date IS NOT NULL
    WHERE disputed IS NOT NULL
    ORDER BY review_id, invoice_date, vendor NULLS LAST
), alerts AS {{feed_rows}}, pointed AS (
    SELECT alert_type, review_id, disputed
    FROM alerts JOIN verdicts USING (invoice_id)
    WHERE alert_location = 'invoice'
    UNION
    SELECT alert_type, review_id, disputed
    FROM alerts JOIN verdicts ON vendor IS NOT DISTINCT FROM canonical_vendor_id
    WHERE alert_location = 'vendor'
      AND date_diff('month', alert_date, month_start) = if(alert_type = 'no_invoice_recieved', 1, 0)
)
SELECT alert_type, count(disputed) AS reviews, count(*) FILTER (disputed) AS disputes,
       avg(disputed::INT) AS dispute_rate,
       dispute_rate / nullif((SELECT avg(disputed::INT) FROM verdicts), 0) AS lift
FROM (VALUES ('vendor_not_seen_in_a_while'), ('accrual_alert'), ('large_month_increase_mtd'),
             ('no_invoice_recieved')) kinds(alert_type)
LEFT JOIN pointed USING (alert_type)
GROUP BY alert_type
