-- Lines with their amount in whole cents.
SELECT *, canonical_line_item_id AS item,
       CASE WHEN isfinite(total_amount)
            THEN (total_amount::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT END AS cents
FROM line_items
