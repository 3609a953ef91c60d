-- Uses: quake_sightings
SELECT id, poll_id, fetched_at, mag, place, status, event_time, longitude, latitude, depth_km
FROM quake_sightings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, poll_id DESC, pos DESC) = 1
