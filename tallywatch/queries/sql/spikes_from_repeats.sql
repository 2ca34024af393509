WITH kept AS {{deduplicate_invoices}}, cleaned AS (
    WITH invoices AS (SELECT * FROM kept) SELECT *, {{is_spike}} AS is_real FROM {{trailing_months}}
)
SELECT s.vendor AS canonical_vendor_id, s.month_start, s.cents / 100 AS spend,
       s.total / (100 * s.n) AS baseline, c.cents / 100 AS spend_without_repeats
FROM {{trailing_spikes}} s
LEFT JOIN cleaned c ON c.vendor IS NOT DISTINCT FROM s.vendor AND c.month_start = s.month_start
WHERE is_real IS NOT TRUE
