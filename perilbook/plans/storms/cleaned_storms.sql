-- Uses: valued_storm_lines, storm_events
SELECT
    event_id, state AS state_name, state_fips, cz_fips, event_type, begin_time, end_time, magnitude,
    deaths_direct, deaths_indirect, injuries_direct, injuries_indirect,
    damage_property AS damage_property_raw, damage_crops AS damage_crops_raw, episode_narrative,
    damage_property_usd, damage_crops_usd, damage_total_usd, severity_score,
    year(begin_time)::INT AS event_year, month(begin_time)::INT AS event_month
FROM valued_storm_lines
SEMI JOIN storm_events USING (line_id)
WHERE plausible
