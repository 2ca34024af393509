SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY s.excess DESC, vendor NULLS LAST)::INT
           AS spike_rank,
       vendor AS canonical_vendor_id, cents / 100 AS spend, total / (100 * n) AS baseline,
       s.excess / 100 AS excess
FROM {{trailing_spikes}} s
QUALIFY spike_rank <= 10
