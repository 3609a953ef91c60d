-- Uses: feed_elements
WITH members AS (
    SELECT poll_id, pos, field, json_extract(feature, '$.properties.' || field) AS value
    FROM (
        SELECT
            *,
            unnest([
                'time', 'updated', 'tsunami', 'nst', 'felt', 'mag', 'rms',
                'place', 'status', 'net', 'magType', 'type'
            ]) AS field
        FROM feed_elements
        WHERE source = 'earthquakes'
    )
)
SELECT
    poll_id,
    pos,
    field,
    CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'text'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value))
    END AS found_type,
    if(json_type(value) IN ('ARRAY', 'OBJECT'), NULL, value ->> '$') AS found_value
FROM members
WHERE json_type(value) != 'NULL' AND CASE
    WHEN field IN ('place', 'status', 'net', 'magType', 'type') THEN found_type != 'text'
    WHEN field IN ('mag', 'rms') THEN found_type != 'number'
    ELSE json_type(value) NOT IN ('BIGINT', 'UBIGINT')
END
