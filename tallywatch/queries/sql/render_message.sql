SELECT canonical_vendor_id, alert_date,
       'Vendor ' || canonical_vendor_id || ' billed on ' || alert_date || ' after ' || gap_days
           || ' days of silence' AS alert_text
FROM {{vendor_gap_alerts}}
