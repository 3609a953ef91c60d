-- Uses: storm_lines, storm_flags
SELECT *
FROM storm_lines
WHERE line_id NOT IN (SELECT line_id FROM storm_flags WHERE criticality = 'error')
