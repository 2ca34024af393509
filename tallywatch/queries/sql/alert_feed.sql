SELECT sha256(array_to_string(
           [coalesce(length(part) || ':' || part, '-')
            FOR part IN [alert_type, canonical_vendor_id, invoice_id, alert_date::VARCHAR]],
           ''))[:32] AS alert_id,
       *
FROM {{feed_rows}}
