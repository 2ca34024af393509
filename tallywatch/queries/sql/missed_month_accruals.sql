WITH gaps AS (
    SELECT canonical_vendor_id, missed_month,
           sum(cents) FILTER (month_start < missed_month) AS total,
           count(cents) FILTER (month_start < missed_month) AS n,
           min(month_start) FILTER (month_start > missed_month) AS resumed_in,
           first(cents ORDER BY month_start) FILTER (month_start > missed_month) AS resumed_cents
    FROM {{missed_months}}
    JOIN {{vendor_months}} ON vendor IS NOT DISTINCT FROM canonical_vendor_id
                          AND month_start >= missed_month - INTERVAL 4 MONTH
    GROUP BY canonical_vendor_id, missed_month
)
SELECT canonical_vendor_id, missed_month, total / (100 * n) AS estimate,
       date_diff('month', missed_month, resumed_in)::INT AS gap_months,
       total * gap_months / (100 * n) AS gap_estimate, resumed_cents / 100 AS resumed_spend
FROM gaps
