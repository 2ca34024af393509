SELECT t.vendor AS canonical_vendor_id, t.month_start, t.cents / 100 AS spend,
       t.last_date AS last_invoice_date,
       t.total / (100 * t.n) AS trailing_mean, t.n::INT AS trailing_months,
       h.total / (100 * h.n) AS history_mean, h.n::INT AS history_months
FROM {{trailing_months}} t
JOIN {{history_months}} h ON h.vendor IS NOT DISTINCT FROM t.vendor
                         AND h.month_start = t.month_start
