-- Uses: quake_sightings, alert_sightings, cleaned_storms, located_storms
WITH lost AS (
    SELECT 'earthquakes' AS source, split(place, ',')[-1] AS written
    FROM quake_sightings
    WHERE state_abbr IS NULL
    UNION ALL
    SELECT 'alerts', state_abbr FROM alert_sightings ANTI JOIN state_codes USING (state_abbr)
    UNION ALL
    SELECT 'storms', state_name FROM cleaned_storms ANTI JOIN located_storms USING (event_id)
)
SELECT
    *,
    coalesce(
        (SELECT state_abbr FROM state_codes WHERE upper(state_abbr) = upper(location_text)),
        (SELECT state_abbr FROM state_codes WHERE upper(state_name) = upper(location_text))
    ) AS suggested_abbr
FROM (
    SELECT source, coalesce(trim(written, ' '), '') AS location_text, count(*) AS records
    FROM lost
    GROUP BY ALL
)
