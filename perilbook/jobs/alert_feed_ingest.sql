-- Uses: alert_sightings
SELECT * EXCLUDE (zones, updates, severe) FROM alert_sightings
