SELECT changed_at::DATE AS change_day, count(*) AS changes, count(*) FILTER (is_void) AS voids,
       count(*) FILTER (NOT is_void AND invoice_date IS NULL) AS undated,
       count(*) FILTER (NOT is_void AND invoice_date < date_trunc('month', changed_at))
           AS backdated,
       (max(changed_at::DATE - invoice_date) FILTER (NOT is_void))::INT AS max_lag_days
FROM (SELECT DISTINCT * FROM invoice_changes)
GROUP BY change_day
