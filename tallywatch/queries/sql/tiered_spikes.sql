SELECT vendor AS canonical_vendor_id, month_start,
       CASE WHEN cents < 100000 THEN 'low' WHEN cents < 1000000 THEN 'mid' ELSE 'high' END AS tier,
       cents / 100 AS spend, total / (100 * n) AS baseline
FROM {{trailing_spikes}}
