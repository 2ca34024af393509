WITH RECURSIVE edges AS (
    SELECT canonical_vendor_id AS a, same_as_vendor_id AS b FROM vendor_links
    UNION
    SELECT same_as_vendor_id, canonical_vendor_id FROM vendor_links
), reach AS (
    SELECT a AS id, a AS other FROM edges WHERE a IS NOT NULL
    UNION
    SELECT id, b FROM reach JOIN edges ON a = other WHERE b IS NOT NULL
)
SELECT id AS canonical_vendor_id, min(other) AS firm_id, count(*) AS firm_size
FROM reach
GROUP BY id
