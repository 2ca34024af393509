SELECT canonical_vendor_id, count(*)::INT AS missed_months,
       min(missed_month) AS first_missed_month, max(missed_month) AS last_missed_month
FROM {{missed_months}}
GROUP BY canonical_vendor_id
