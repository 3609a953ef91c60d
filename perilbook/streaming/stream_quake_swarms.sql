-- Uses: quake_sightings
WITH first_shocks AS (
    SELECT state_abbr, event_time AS first_time
    FROM (SELECT DISTINCT state_abbr, event_time FROM quake_sightings)
    QUALIFY coalesce(
        event_time > lag(event_time) OVER (PARTITION BY state_abbr ORDER BY event_time) + INTERVAL 30 MINUTE,
        true
    )
)
SELECT
    q.state_abbr,
    first_time,
    max(event_time) AS last_time,
    count(DISTINCT id) AS quakes,
    max(mag) AS max_magnitude
FROM quake_sightings AS q
ASOF JOIN first_shocks AS f ON f.state_abbr = q.state_abbr AND q.event_time >= f.first_time
GROUP BY ALL
HAVING quakes >= 3
