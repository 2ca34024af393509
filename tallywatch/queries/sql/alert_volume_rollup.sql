WITH placed AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
           unnest([date_trunc('month', alert_date), date_trunc('quarter', alert_date),
                   date_trunc('year', alert_date), NULL])::DATE AS period_start
    FROM {{feed_rows}}
)
SELECT grain, period_start, coalesce(placed.alert_type, 'all') AS alert_type, count(*) AS alerts,
       count(DISTINCT [canonical_vendor_id]) AS vendors
FROM placed
GROUP BY grain, period_start, ROLLUP (placed.alert_type)
