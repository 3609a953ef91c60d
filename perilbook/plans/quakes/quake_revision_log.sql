-- Uses: quake_sightings
WITH marked AS (
    SELECT *, report IS DISTINCT FROM lag(report) OVER in_order AS differs
    FROM (
        SELECT *, struct_pack(mag, place, status, event_time, longitude, latitude, depth_km) AS report
        FROM quake_sightings
    )
    WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at, poll_id, pos)
),
numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY id ORDER BY fetched_at, poll_id, pos)::INT AS version
    FROM marked
),
versions AS (
    SELECT id, version, mag, status, event_time, min(fetched_at) AS seen_at, count(*) AS sightings
    FROM numbered
    GROUP BY ALL
)
SELECT
    id,
    version,
    seen_at,
    lead(seen_at) OVER in_order AS superseded_at,
    mag,
    lag(mag) OVER in_order AS previous_mag,
    status,
    event_time,
    sightings
FROM versions
WINDOW in_order AS (PARTITION BY id ORDER BY version)
