WITH months AS (
    SELECT * FROM {{vendor_months}} WHERE cents IS NOT NULL
), baselined AS (
    SELECT m.lookback_days, m.vendor, m.month_start, m.cents, sum(e.cents) AS total, count(*) AS n
    FROM (SELECT *, unnest([90, 180, 365, 730]) AS lookback_days FROM months) m
    JOIN months e ON e.vendor IS NOT DISTINCT FROM m.vendor
                 AND m.last_date - e.last_date BETWEEN 0 AND m.lookback_days
    GROUP BY ALL
), tiers AS (
    SELECT *, unnest([90, 180, 365, 730]) AS lookback_days
    FROM (VALUES ('low', 1e4, 1e5), ('mid', 1e5, 1e6), ('high', 1e6, 1e99)) t(tier, floor, ceiling)
)
SELECT s.lookback_days, tier, multiple_percent, count(cents) AS tier_months,
       count(*) FILTER (cents * n * 100 >= total * multiple_percent) AS alerts
FROM (SELECT *, unnest([125, 150, 200, 300, 400, 600]) AS multiple_percent FROM tiers) s
LEFT JOIN baselined b ON b.lookback_days = s.lookback_days AND cents >= floor AND cents < ceiling
GROUP BY ALL
