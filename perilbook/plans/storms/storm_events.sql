-- The newest valid line of each event.
-- Uses: valid_storm_lines
SELECT event_id, * EXCLUDE (event_id)
FROM valid_storm_lines
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_created DESC, line_id DESC) = 1
