SELECT invoice_date AS alert_date,
       'Line items from vendor ' || canonical_vendor_id
           || ' in this invoice cover future periods (through ' || coverage_end || ' )'
           AS alert_text,
       'accrual_alert' AS alert_type, 'invoice' AS alert_location, invoice_id, canonical_vendor_id,
       coverage_end, days_ahead
FROM {{over_day_limit}}
