-- Uses: quake_sightings
SELECT * EXCLUDE (state_abbr) FROM quake_sightings
