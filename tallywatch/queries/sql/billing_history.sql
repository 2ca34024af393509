SELECT vendor AS canonical_vendor_id,
       list_filter(list(month_start ORDER BY month_start), lambda d: d IS NOT NULL)
           AS billed_months,
       list_filter(list(date_trunc('quarter', month_start)::DATE ORDER BY month_start),
                   lambda d: d IS NOT NULL) AS billed_quarters,
       list_filter(list(last_date ORDER BY month_start), lambda d: d IS NOT NULL)
           AS last_invoice_dates
FROM {{vendor_months}}
GROUP BY vendor
