WITH charges AS (
    SELECT * FROM {{priced_invoices}} WHERE invoice_date IS NOT NULL AND cents > 0
), amounts AS (
    SELECT vendor, cents, count(DISTINCT invoice_date) AS days,
           count(*) * 10 >= sum(count(*)) OVER (PARTITION BY vendor) AS is_common
    FROM charges
    GROUP BY vendor, cents
)
SELECT c.vendor AS canonical_vendor_id, c.invoice_id, c.invoice_date, c.cents / 100 AS amount,
       max(u.cents) / 100 AS usual_amount, min(c.cents // u.cents)::INT AS factor
FROM charges c
JOIN amounts a ON a.vendor IS NOT DISTINCT FROM c.vendor AND a.cents = c.cents
JOIN amounts u ON u.vendor IS NOT DISTINCT FROM c.vendor AND c.cents IN (u.cents * 10, u.cents * 100)
WHERE a.days = 1 AND u.days > 1 AND u.is_common
GROUP BY c.vendor, c.invoice_id, c.invoice_date, c.cents
