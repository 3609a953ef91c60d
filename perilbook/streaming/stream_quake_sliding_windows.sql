-- Uses: quake_sightings
SELECT
    state_abbr,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT id) AS quakes,
    max(mag) AS max_magnitude
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM quake_sightings
    WHERE state_abbr IS NOT NULL
)
GROUP BY ALL
