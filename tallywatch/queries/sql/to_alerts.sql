SELECT invoice_date AS alert_date,
       'Invoice from vendor ' || canonical_vendor_id || ' is due in ' || terms_days
           || ' days, not the usual ' || usual_terms_days AS alert_text,
       'shortened_payment_terms' AS alert_type, 'invoice' AS alert_location, invoice_id,
       canonical_vendor_id
FROM {{shortened_payment_terms}}
