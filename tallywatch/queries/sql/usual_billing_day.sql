SELECT vendor AS canonical_vendor_id, day(last_date)::INT AS usual_day,
       count(*)::INT AS months_on_day,
       (sum(count(*)) OVER (PARTITION BY vendor))::INT AS billed_months
FROM {{vendor_months}}
WHERE month_start IS NOT NULL
GROUP BY vendor, usual_day
QUALIFY row_number() OVER (PARTITION BY vendor ORDER BY count(*) DESC, usual_day) = 1
