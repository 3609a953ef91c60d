-- The flat earthquake features, with the rules that each breaks.
-- Uses: feed_elements
WITH flat AS (
    SELECT
        poll_id,
        pos,
        fetched_at,
        feature ->> '$.id' AS id,
        TRY_CAST(feature ->> '$.properties.mag' AS DOUBLE) AS mag,
        feature ->> '$.properties.place' AS place,
        feature ->> '$.properties.type' AS event_type,
        feature ->> '$.properties.status' AS status,
        TRY_CAST(feature ->> '$.properties.tsunami' AS BIGINT) != 0 AS tsunami_flag,
        make_timestamp(TRY_CAST(feature ->> '$.properties.time' AS BIGINT) * 1000) AS event_time,
        TRY_CAST(feature ->> '$.geometry.coordinates[0]' AS DOUBLE) AS longitude,
        TRY_CAST(feature ->> '$.geometry.coordinates[1]' AS DOUBLE) AS latitude,
        TRY_CAST(feature ->> '$.geometry.coordinates[2]' AS DOUBLE) AS depth_km
    FROM feed_elements
    WHERE source = 'earthquakes'
)
SELECT
    *,
    concat_ws(
        ',',
        if(abs(longitude) <= 180 AND abs(latitude) <= 90, NULL, 'valid_coordinates'),
        if(id IS NOT NULL, NULL, 'valid_event_id'),
        if(event_time IS NOT NULL, NULL, 'valid_event_time'),
        if(mag BETWEEN -2 AND 10, NULL, 'valid_magnitude')
    ) AS failed_rules
FROM flat
