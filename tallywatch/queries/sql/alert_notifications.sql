WITH RECURSIVE calendars AS (
    SELECT canonical_vendor_id, alert_type, list(alert_date) AS days FROM {{feed_rows}} GROUP BY ALL
), sent AS (
    SELECT *, list_min(days) AS notified_on, 1 AS notification_no FROM calendars
    UNION ALL
    SELECT canonical_vendor_id, alert_type, days,
           list_min([d FOR d IN days IF d - notified_on >= 7]), notification_no + 1
    FROM sent
    WHERE list_max(days) - notified_on >= 7
)
SELECT * EXCLUDE (days), len([d FOR d IN days IF d - notified_on BETWEEN 0 AND 6]) AS alerts_covered
FROM sent
