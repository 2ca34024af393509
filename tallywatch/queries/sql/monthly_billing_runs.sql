SELECT vendor AS canonical_vendor_id,
       list_max([m FOR m IN months IF m <= month_start
                 AND NOT list_contains(months, (m - INTERVAL 1 MONTH)::DATE)]) AS run_start,
       month_start AS run_end, (date_diff('month', run_start, month_start) + 1)::INT AS run_months,
       list_min([m FOR m IN months IF m > month_start]) AS next_billed_month,
       run_months >= 4 AND next_billed_month IS NOT NULL AS is_break
FROM {{vendor_calendars}}
WHERE NOT list_contains(months, (month_start + INTERVAL 1 MONTH)::DATE)
