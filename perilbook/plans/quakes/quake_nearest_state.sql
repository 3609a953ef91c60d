-- Uses: nearest_zones
SELECT id, ugc, nearest_state_abbr, distance_km
FROM nearest_zones
WHERE state_abbr IS NULL
