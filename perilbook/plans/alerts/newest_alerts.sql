-- The newest sighting of each alert, with its distinct zones as a list.
-- Uses: alert_sightings
SELECT
    * REPLACE (list_sort(list_distinct([upper(code) FOR code IN zones IF code != ''])) AS zones),
    count(*) OVER same_id AS sightings,
    min(fetched_at) OVER same_id AS first_seen,
    max(fetched_at) OVER same_id AS last_seen
FROM alert_sightings
WINDOW same_id AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, poll_id DESC, pos DESC) = 1
