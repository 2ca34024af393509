SELECT vendor AS canonical_vendor_id, (month_start + INTERVAL 1 MONTH)::DATE AS missed_month
FROM {{vendor_calendars}}
WHERE NOT list_contains(months, missed_month) AND list_max(months) > missed_month
  AND list_has_all(months, [(month_start - INTERVAL (n) MONTH)::DATE FOR n IN [1, 2, 3]])
