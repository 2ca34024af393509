WITH prepaid AS (
    SELECT DISTINCT i.*, greatest(period_end_date, latest_line_end) AS last_day_served,
           if(period_start_date <= last_day_served, period_start_date, invoice_date) AS first_day
    FROM {{priced_invoices}} i
    LEFT JOIN {{latest_line_end}} l ON l.invoice_id = i.invoice_id
    WHERE cents IS NOT NULL AND last_day_served - invoice_date > 90
), months AS (
    SELECT *, last_day_served - first_day + 1 AS all_days,
           unnest(generate_series(date_trunc('month', first_day), last_day_served,
                                  INTERVAL 1 MONTH))::DATE AS service_month
    FROM prepaid
), spread AS (
    SELECT *, greatest(service_month - first_day, 0) AS days_before,
           least(last_day(service_month) - first_day + 1, all_days) AS days_through,
           sign(cents) * ((2 * abs(cents) * days_before + all_days) // (2 * all_days))
               AS used_before,
           sign(cents) * ((2 * abs(cents) * days_through + all_days) // (2 * all_days)) AS used
    FROM months
)
SELECT invoice_id, canonical_vendor_id, invoice_date, service_month AS month_start,
       (days_through - days_before)::INT AS service_days, (used - used_before) / 100 AS expense,
       (cents - used) / 100 AS remaining
FROM spread
