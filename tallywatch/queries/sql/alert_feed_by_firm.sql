WITH by_firm AS (
    SELECT i.* REPLACE (coalesce(firm_id, i.canonical_vendor_id) AS canonical_vendor_id)
    FROM invoices i
    LEFT JOIN {{resolve_linked_vendors}} f ON f.canonical_vendor_id = i.canonical_vendor_id
)
SELECT * FROM (WITH invoices AS (SELECT * FROM by_firm) SELECT * FROM {{feed_rows}})
