-- Uses: quake_sightings, alert_sightings
SELECT DISTINCT q.id AS quake_id, a.id AS alert_id, state_abbr
FROM quake_sightings AS q
JOIN alert_sightings AS a USING (state_abbr)
WHERE q.mag >= 2 AND a.severe AND q.event_time BETWEEN a.effective AND a.effective + INTERVAL 3 HOUR
