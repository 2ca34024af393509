-- Each dated month with the total and number of months in the 365 days up to it.
WITH months AS {{vendor_months}}
SELECT m.vendor, m.month_start, m.last_date, m.cents, sum(e.cents) AS total, count(e.cents) AS n
FROM months m
JOIN months e ON e.vendor IS NOT DISTINCT FROM m.vendor
             AND m.last_date - e.last_date BETWEEN 0 AND 365
GROUP BY ALL
