-- Uses: valid_storm_lines
SELECT
    bad.line_id,
    bad.event_id,
    CASE
        WHEN bad.event_id IS NULL THEN 'no_id'
        WHEN later.line_id IS NOT NULL THEN 'corrected'
        WHEN bad.event_id IN (SELECT event_id FROM valid_storm_lines) THEN 'stale'
        ELSE 'missing'
    END AS outcome,
    later.line_id AS corrected_line_id,
    (later.file_created - bad.file_created)::INT AS days_open
FROM (SELECT * FROM storm_rows ANTI JOIN valid_storm_lines USING (line_id)) AS bad
LEFT JOIN valid_storm_lines AS later
    ON later.event_id = bad.event_id
    AND (later.file_created, later.line_id) > (bad.file_created, bad.line_id)
QUALIFY row_number() OVER (PARTITION BY bad.line_id ORDER BY later.file_created, later.line_id) = 1
