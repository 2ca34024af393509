WITH spans AS (
    SELECT vendor, item, invoice_id, min(period_start_date) AS span_start,
           max(period_end_date) AS span_end
    FROM {{billed_lines}}
    WHERE isfinite(total_amount) AND total_amount > 0 AND period_start_date <= period_end_date
    GROUP BY ALL
)
SELECT s.vendor AS canonical_vendor_id, s.item AS canonical_line_item_id, s.invoice_id,
       s.span_start, s.span_end,
       max(least(e.span_end, s.span_end) - s.span_start + 1)::INT AS overlap_days
FROM spans s
JOIN spans e ON e.vendor = s.vendor AND e.item = s.item AND e.span_end >= s.span_start
            AND (e.span_start, e.span_end, e.invoice_id) < (s.span_start, s.span_end, s.invoice_id)
GROUP BY ALL
