-- Uses: quake_features, alert_features
WITH tests AS (
    SELECT
        'earthquakes' AS source,
        fetched_at,
        failed_rules,
        unnest(['valid_event_id', 'valid_magnitude', 'valid_event_time', 'valid_coordinates']) AS rule_name
    FROM quake_features
    UNION ALL
    SELECT
        'alerts',
        fetched_at,
        failed_rules,
        unnest(['valid_alert_id', 'valid_event', 'valid_severity', 'valid_effective'])
    FROM alert_features
)
SELECT
    source,
    fetched_at::DATE AS fetch_date,
    rule_name,
    count(*) FILTER (NOT list_contains(split(failed_rules, ','), rule_name)) AS passed,
    count(*) FILTER (list_contains(split(failed_rules, ','), rule_name)) AS failed,
    count(*) FILTER (failed_rules != '') AS dropped
FROM tests
GROUP BY ALL
