-- Each month with the total and number of all its vendor's months.
SELECT vendor, month_start, last_date, cents,
       sum(cents) OVER (PARTITION BY vendor) AS total, count(cents) OVER (PARTITION BY vendor) AS n
FROM {{vendor_months}}
