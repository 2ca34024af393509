WITH billed AS (
    SELECT DISTINCT vendor, date_trunc('quarter', month_start)::DATE AS quarter_start, quarters
    FROM {{vendor_calendars}}
), run_ends AS (
    SELECT *, list_min([q FOR q IN quarters IF q > quarter_start]) AS next_billed,
           list_max([q FOR q IN quarters IF q <= quarter_start
                     AND NOT list_contains(quarters, (q - INTERVAL 3 MONTH)::DATE)]) AS run_start
    FROM billed
    WHERE NOT list_contains(quarters, (quarter_start + INTERVAL 3 MONTH)::DATE)
)
SELECT vendor AS canonical_vendor_id, quarter_start,
       (date_diff('quarter', run_start, quarter_start) + 1)::INT AS run_length, next_billed
FROM run_ends
WHERE run_length >= 3 AND next_billed IS NOT NULL
