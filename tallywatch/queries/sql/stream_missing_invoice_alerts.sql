SELECT canonical_vendor_id, alert_date, usual_day FROM {{missing_invoice_alerts}}
