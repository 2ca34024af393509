-- Each billed month beside the list of all its vendor's billed months and quarters.
SELECT *, list(month_start) OVER (PARTITION BY vendor) AS months,
       list(date_trunc('quarter', month_start)::DATE) OVER (PARTITION BY vendor) AS quarters
FROM {{vendor_months}}
WHERE month_start IS NOT NULL
