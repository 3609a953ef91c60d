-- Uses: alert_sightings
SELECT DISTINCT id, state_abbr, severity, event, state_name
FROM (SELECT id, severity, event, unnest(zones) AS ugc FROM alert_sightings WHERE severe)
JOIN state_codes ON state_abbr = upper(left(ugc, 2))
