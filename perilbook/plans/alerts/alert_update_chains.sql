-- Uses: newest_alerts
WITH RECURSIVE named AS (SELECT id, unnest(updates) AS other_id FROM newest_alerts),
links AS MATERIALIZED (SELECT id, other_id FROM named UNION SELECT other_id, id FROM named),
reached AS (
    SELECT id, id AS other_id FROM newest_alerts
    UNION
    SELECT r.id, l.other_id FROM reached AS r JOIN links AS l ON l.id = r.other_id
)
SELECT
    r.id,
    first(a.id ORDER BY a.effective, a.id) AS incident_id,
    min(a.effective) AS incident_start,
    count(*) AS incident_alerts
FROM reached AS r
JOIN newest_alerts AS a ON a.id = r.other_id
GROUP BY r.id
