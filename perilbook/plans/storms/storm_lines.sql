-- The lines of the extracts, with empty text as null.
SELECT * REPLACE (
    nullif(state, '') AS state,
    nullif(cz_type, '') AS cz_type,
    nullif(event_type, '') AS event_type,
    nullif(begin_date_time, '') AS begin_date_time,
    nullif(end_date_time, '') AS end_date_time,
    nullif(damage_property, '') AS damage_property,
    nullif(damage_crops, '') AS damage_crops,
    nullif(episode_narrative, '') AS episode_narrative,
    nullif(event_narrative, '') AS event_narrative
)
FROM storm_rows
