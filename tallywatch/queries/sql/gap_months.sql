SELECT canonical_vendor_id, invoice_date, gap_days, round(gap_days / 30)::INT AS gap_months
FROM {{billing_day_gaps}}
WHERE gap_days IS NOT NULL
