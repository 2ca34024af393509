SELECT canonical_vendor_id, (month_start + INTERVAL 1 MONTH)::DATE AS missed_month,
       unnest(range(missed_month, next_billed, INTERVAL 1 DAY))::DATE AS day
FROM {{monthly_run_breaks}}
