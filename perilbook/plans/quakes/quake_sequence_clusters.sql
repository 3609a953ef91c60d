-- Uses: nearby_quakes, latest_quakes
WITH RECURSIVE links AS MATERIALIZED (
    SELECT id, other_id
    FROM nearby_quakes
    WHERE other_time BETWEEN event_time - INTERVAL 6 HOUR AND event_time + INTERVAL 6 HOUR
),
reached AS (
    SELECT id, id AS other_id FROM latest_quakes
    UNION
    SELECT r.id, l.other_id FROM reached AS r JOIN links AS l ON l.id = r.other_id
)
SELECT
    r.id,
    first(q.id ORDER BY q.mag DESC, q.event_time, q.id) AS sequence_id,
    count(*) AS sequence_size,
    min(q.event_time) AS sequence_start
FROM reached AS r
JOIN latest_quakes AS q ON q.id = r.other_id
GROUP BY r.id
