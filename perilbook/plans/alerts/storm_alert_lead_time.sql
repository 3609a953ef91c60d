-- Uses: storm_alert_pairs
SELECT
    event_id,
    ugc,
    begin_time,
    count(id) AS alerts,
    first(id ORDER BY effective, id) AS first_alert_id,
    max(epoch_us(begin_time) - epoch_us(effective)) // 1000000 AS lead_seconds
FROM storm_alert_pairs
GROUP BY ALL
