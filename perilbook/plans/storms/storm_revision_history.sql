-- Uses: valid_storm_lines
WITH loaded AS (
    SELECT
        event_id,
        file_created,
        struct_pack(
            state, event_type, begin_date_time, deaths_direct, injuries_direct,
            damage_property, damage_crops
        ) AS report
    FROM valid_storm_lines
    QUALIFY line_id = max(line_id) OVER (PARTITION BY event_id, file_created)
),
changes AS (
    SELECT *
    FROM loaded
    QUALIFY report IS DISTINCT FROM lag(report) OVER (PARTITION BY event_id ORDER BY file_created)
)
SELECT
    event_id,
    row_number() OVER in_order::INT AS version,
    file_created AS valid_from,
    lead(file_created) OVER in_order AS valid_to,
    report.*
FROM changes
WINDOW in_order AS (PARTITION BY event_id ORDER BY file_created)
