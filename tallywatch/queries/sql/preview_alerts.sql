SELECT row_number() OVER (PARTITION BY alert_type
                          ORDER BY alert_date, canonical_vendor_id, invoice_id, alert_text)::INT
           AS preview_no,
       *
FROM {{feed_rows}}
QUALIFY preview_no <= if(alert_type = 'no_invoice_recieved', 5, 1)
