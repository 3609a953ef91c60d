-- Uses: newest_alerts
SELECT
    id, event, severity, certainty, urgency, headline, state_abbr, effective, expires, sender_name,
    coalesce(array_to_string(zones, ','), '') AS zones,
    sightings, first_seen, last_seen
FROM newest_alerts
