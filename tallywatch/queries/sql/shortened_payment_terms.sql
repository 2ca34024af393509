WITH terms AS (
    SELECT DISTINCT invoice_id, canonical_vendor_id, invoice_date, due_date,
                    (due_date - invoice_date)::INT AS terms_days
    FROM invoices
    WHERE terms_days IS NOT NULL
), voted AS (
    SELECT *, count(*) OVER (PARTITION BY canonical_vendor_id, terms_days) AS votes FROM terms
)
SELECT * EXCLUDE (votes),
       first(terms_days) OVER (PARTITION BY canonical_vendor_id ORDER BY votes DESC, terms_days)
           AS usual_terms_days
FROM voted
QUALIFY terms_days < usual_terms_days
