SELECT *, last_day(missed_month) AS month_end, {{overrun_end}} AS overrun_end
FROM {{missed_months}}
