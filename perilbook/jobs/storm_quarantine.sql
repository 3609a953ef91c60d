-- Uses: storm_flags
SELECT
    line_id,
    source_file,
    event_id,
    string_agg(check_name, ',' ORDER BY check_name) FILTER (criticality = 'error') AS errors,
    string_agg(check_name, ',' ORDER BY check_name) FILTER (criticality = 'warn') AS warnings
FROM storm_flags
GROUP BY ALL
