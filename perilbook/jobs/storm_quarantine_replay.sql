-- Uses: storm_lines, storm_flags, storm_events
WITH fresh AS (
    SELECT event_id, line_id
    FROM storm_lines
    WHERE line_id NOT IN (
        SELECT line_id FROM storm_flags WHERE criticality = 'error' AND check_name <> 'state_fips_range'
    )
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_created DESC, line_id DESC) = 1
),
rejected AS (
    SELECT line_id, event_id, bool_or(check_name <> 'state_fips_range') AS held
    FROM storm_flags
    WHERE criticality = 'error'
    GROUP BY ALL
)
SELECT
    rejected.line_id,
    rejected.event_id,
    CASE
        WHEN held THEN 'held'
        WHEN fresh.line_id <> rejected.line_id THEN 'superseded'
        WHEN storm_events.line_id IS NULL THEN 'inserted'
        ELSE 'replaced'
    END AS outcome,
    storm_events.line_id AS line_before,
    fresh.line_id AS line_after
FROM rejected
LEFT JOIN storm_events ON storm_events.event_id = rejected.event_id
LEFT JOIN fresh ON fresh.event_id = rejected.event_id
