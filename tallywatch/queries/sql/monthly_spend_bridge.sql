WITH months AS (
    SELECT vendor, month_start, coalesce(cents, 0) AS cents,
           month_start = list_min(months) AS is_new
    FROM {{vendor_calendars}}
), moves AS (
    SELECT coalesce(m.month_start, p.month_start) AS month_start,
           coalesce(p.cents, 0) AS was, coalesce(m.cents, 0) AS now,
           CASE WHEN m.is_new THEN 'new'
                WHEN p.cents IS NULL THEN 'returning'
                WHEN m.cents IS NULL THEN 'silent'
                WHEN m.cents > p.cents THEN 'up'
                ELSE 'down' END AS kind
    FROM months m
    FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start)
               FROM months) p
           ON p.vendor IS NOT DISTINCT FROM m.vendor AND p.month_start = m.month_start
)
SELECT month_start, sum(was) / 100 AS previous_spend,
       sum(if(kind = 'new', now - was, 0)) / 100 AS new_vendors,
       sum(if(kind = 'returning', now - was, 0)) / 100 AS returning_vendors,
       sum(if(kind = 'silent', now - was, 0)) / 100 AS silent_vendors,
       sum(if(kind = 'up', now - was, 0)) / 100 AS increases,
       sum(if(kind = 'down', now - was, 0)) / 100 AS decreases,
       sum(now) / 100 AS spend
FROM moves
GROUP BY month_start
