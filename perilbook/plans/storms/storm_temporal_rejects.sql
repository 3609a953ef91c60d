-- Uses: valued_storm_lines, storm_events
SELECT
    event_id,
    CASE
        WHEN begin_time IS NULL THEN 'unreadable_begin'
        WHEN begin_time > '2025-01-01' THEN 'future_begin'
        ELSE 'end_before_begin'
    END AS reason,
    begin_date_time,
    end_date_time,
    source_file
FROM valued_storm_lines
SEMI JOIN storm_events USING (line_id)
WHERE NOT plausible
