SELECT invoice_date AS alert_date,
       'First new bill in ' || round(gap_days / 30)::INT || '.0 months from vendor '
           || canonical_vendor_id AS alert_text,
       'vendor_not_seen_in_a_while' AS alert_type, 'invoice' AS alert_location, invoice_id,
       canonical_vendor_id, gap_days, round(gap_days / 30)::INT AS gap_months
FROM {{billing_day_gaps}}
WHERE gap_days > 90
