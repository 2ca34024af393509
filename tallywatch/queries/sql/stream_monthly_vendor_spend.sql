SELECT * FROM {{monthly_vendor_spend}} WHERE month_start IS NOT NULL
