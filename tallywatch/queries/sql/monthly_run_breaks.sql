SELECT canonical_vendor_id, run_end AS month_start, run_months AS run_length,
       next_billed_month AS next_billed
FROM {{monthly_billing_runs}}
WHERE is_break
