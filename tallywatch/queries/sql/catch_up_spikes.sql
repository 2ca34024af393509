WITH resumed AS (
    SELECT s.*, date_diff('month', run_end, month_start) AS covered, is_break
    FROM {{trailing_spikes}} s
    JOIN {{monthly_billing_runs}} r ON r.canonical_vendor_id IS NOT DISTINCT FROM s.vendor
                                   AND r.next_billed_month = s.month_start
)
SELECT vendor AS canonical_vendor_id, last_date AS alert_date, cents / 100 AS spend,
       total / (100 * n) AS baseline, (covered - 1)::INT AS skipped_months,
       cents / (100 * covered) AS spread_spend,
       CASE WHEN cents >= 1000000 * covered THEN 2 * cents * n >= 3 * total * covered
            WHEN cents >= 100000 * covered THEN cents * n >= 3 * total * covered
            WHEN cents >= 10000 * covered THEN cents * n >= 6 * total * covered
            ELSE false END AS still_spike,
       is_break AS after_missed_month
FROM resumed
