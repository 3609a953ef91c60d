-- Every test of a line by a rule of the table that can be applied.
WITH cells AS (
    SELECT l.line_id, l.event_id, r.*, json_extract(l.fields, '$."' || r.column_name || '"') AS value
    FROM (SELECT line_id, event_id, event_type, to_json(s) AS fields FROM storm_rows AS s) AS l
    JOIN quality_rules AS r ON r.only_event_type IS NULL OR r.only_event_type = l.event_type
)
SELECT
    line_id,
    rule_name,
    criticality,
    event_id,
    CASE check_function
        WHEN 'is_not_null' THEN json_type(value) = 'NULL'
        WHEN 'is_not_null_and_not_empty' THEN coalesce(value ->> '$', '') = ''
        WHEN 'is_in_range' THEN json_type(value) != 'VARCHAR' AND coalesce(
            TRY_CAST(value AS DOUBLE) < min_limit OR TRY_CAST(value AS DOUBLE) > max_limit, false
        )
        WHEN 'is_in_list' THEN json_type(value) = 'VARCHAR' AND coalesce(
            NOT list_contains(allowed, value ->> '$'), false
        )
    END AS failed
FROM cells
WHERE value IS NOT NULL AND failed IS NOT NULL
