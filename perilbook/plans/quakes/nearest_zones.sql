-- Each quake with the nearest zone of a state within 100 km, or with none.
-- Uses: latest_quakes
WITH distances AS (
    SELECT
        q.id,
        z.ugc,
        z.state_abbr AS nearest_state_abbr,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(z.latitude - q.latitude) / 2) ** 2
            + cos(radians(q.latitude)) * cos(radians(z.latitude))
            * sin(radians(z.longitude - q.longitude) / 2) ** 2
        ))) AS distance_km
    FROM latest_quakes AS q
    JOIN zone_points AS z ON z.latitude BETWEEN q.latitude - 1 AND q.latitude + 1
    WHERE z.longitude IS NOT NULL AND z.state_abbr IN (SELECT state_abbr FROM state_codes)
)
SELECT q.id, q.state_abbr, q.mag, d.ugc, d.nearest_state_abbr, d.distance_km
FROM latest_quakes AS q
LEFT JOIN distances AS d ON d.id = q.id AND d.distance_km <= 100
QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY d.distance_km, d.ugc) = 1
