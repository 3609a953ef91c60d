-- Uses: storm_lines
WITH cells AS (
    SELECT file_year, file_created, column_name, json_extract(fields, '$.' || column_name) AS value
    FROM (
        SELECT
            file_year,
            file_created,
            to_json(l) AS fields,
            unnest([
                'event_id', 'state', 'state_fips', 'cz_fips', 'event_type',
                'begin_date_time', 'end_date_time', 'magnitude',
                'deaths_direct', 'deaths_indirect', 'injuries_direct', 'injuries_indirect',
                'damage_property', 'damage_crops', 'episode_narrative'
            ]) AS column_name
        FROM storm_lines AS l
    )
),
sized AS (
    SELECT
        *,
        value ->> '$' AS written,
        CASE
            WHEN json_type(value) = 'VARCHAR' THEN length(written)
            WHEN column_name != 'event_id' THEN TRY_CAST(written AS DOUBLE)
        END AS size
    FROM cells
)
SELECT
    file_year,
    file_created,
    column_name,
    count(*) AS lines,
    count(*) - count(written) AS missing,
    count(DISTINCT written) AS distinct_values,
    min(size) AS min_value,
    max(size) AS max_value
FROM sized
GROUP BY ALL
