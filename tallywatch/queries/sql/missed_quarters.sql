SELECT canonical_vendor_id, (quarter_start + INTERVAL 3 MONTH)::DATE AS missed_quarter,
       run_length AS run_quarters, next_billed AS resumed_quarter
FROM {{quarterly_run_breaks}}
