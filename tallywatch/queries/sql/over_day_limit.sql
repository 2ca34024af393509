SELECT * FROM {{coverage_horizon}} WHERE days_ahead > 90
