-- Uses: storm_alert_pairs, newest_alerts
SELECT
    sender_name,
    event,
    count(DISTINCT a.id) AS alerts,
    count(DISTINCT p.id) AS verified_alerts,
    count(DISTINCT p.event_id) AS storm_events,
    1 - count(DISTINCT p.id) / count(DISTINCT a.id) AS false_alarm_ratio
FROM newest_alerts AS a
LEFT JOIN storm_alert_pairs AS p ON p.id = a.id
GROUP BY ALL
