-- One row per vendor and month; undated invoices form a month with null dates.
SELECT vendor, month_start, count(*) AS invoice_count, sum(cents) AS cents,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM {{priced_invoices}}
GROUP BY vendor, month_start
