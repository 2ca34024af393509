WITH spans AS (SELECT *, last_day(missed_month) AS span_end FROM {{missed_months}})
SELECT * FROM {{missing_alert_rows}}
