SELECT * EXCLUDE (days_ahead) FROM {{accrual_alerts}}
