-- Uses: valued_storm_lines, storm_events
SELECT
    field,
    coalesce(regexp_replace(written, '[0-9]+', '9', 'g'), '') AS shape,
    count(*) AS events,
    sum(usd) AS total_usd,
    min(written) AS example
FROM (
    SELECT
        unnest(['property', 'crops']) AS field,
        unnest([damage_property, damage_crops]) AS written,
        unnest([damage_property_usd, damage_crops_usd]) AS usd
    FROM valued_storm_lines
    SEMI JOIN storm_events USING (line_id)
)
GROUP BY ALL
