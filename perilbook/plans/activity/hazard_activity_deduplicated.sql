-- The rollup, with the newest versions standing in for the sightings.
-- Uses: latest_quakes, newest_alerts, located_storms
WITH quake_sightings AS (SELECT * FROM latest_quakes),
alert_sightings AS (SELECT * FROM newest_alerts)
SELECT * FROM (
    -- Includes: daily_activity
)
