WITH steps AS (
    SELECT vendor, month_start,
           month(month_start) = month(lag(month_start) OVER history) % 12 + 1 AS follows
    FROM {{vendor_months}}
    WHERE month_start IS NOT NULL
    WINDOW history AS (PARTITION BY vendor ORDER BY month_start)
), spans AS (
    SELECT vendor AS canonical_vendor_id, (month_start + INTERVAL 1 MONTH)::DATE AS missed_month,
           {{overrun_end}} AS span_end
    FROM steps
    WINDOW history AS (PARTITION BY vendor ORDER BY month_start)
    QUALIFY follows AND lag(follows) OVER history AND lag(follows, 2) OVER history
        AND NOT lead(follows) OVER history
)
SELECT * FROM {{missing_alert_rows}}
