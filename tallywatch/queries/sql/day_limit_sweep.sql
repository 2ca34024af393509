WITH cases AS (
    SELECT 'gap' AS rule, canonical_vendor_id, gap_days AS days FROM {{billing_day_gaps}}
    UNION ALL
    SELECT 'accrual', canonical_vendor_id, days_ahead FROM {{coverage_horizon}}
), settings AS (
    SELECT rule, unnest(range(15, 391, 15))::INT AS day_limit
    FROM (VALUES ('gap'), ('accrual')) rules(rule)
)
SELECT s.rule, day_limit, count(days) AS alerts,
       count(DISTINCT [canonical_vendor_id]) FILTER (days IS NOT NULL) AS vendors
FROM settings s
LEFT JOIN cases c ON c.rule = s.rule AND days > day_limit
GROUP BY ALL
