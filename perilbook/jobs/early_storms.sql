-- Each event's newest valid line, valued, before the second delivery.
-- Uses: valued_storm_lines
SELECT *
FROM valued_storm_lines
WHERE file_created < '2024-07-01'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_created DESC, line_id DESC) = 1
