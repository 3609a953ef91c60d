-- Uses: quake_sightings
SELECT
    * EXCLUDE (poll_id, pos, fetched_at),
    count(*) OVER same_id AS sightings,
    min(fetched_at) OVER same_id AS first_seen,
    max(fetched_at) OVER same_id AS last_seen
FROM quake_sightings
WINDOW same_id AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, poll_id DESC, pos DESC) = 1
