-- Uses: storm_alert_pairs, storm_events
WITH measured AS (
    SELECT
        event_id, ugc, begin_lat, begin_lon,
        coalesce(abs(begin_lat) <= 90 AND abs(begin_lon) <= 180, false) AS possible,
        CASE WHEN possible THEN 2 * 6371 * asin(sqrt(
            sin(radians(latitude - begin_lat) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(begin_lat)) * sin(radians(longitude - begin_lon) / 2) ** 2
        )) END AS distance_km
    FROM (SELECT DISTINCT event_id, ugc FROM storm_alert_pairs)
    JOIN storm_events USING (event_id)
    LEFT JOIN zone_points USING (ugc)
    WHERE begin_lat IS NOT NULL OR begin_lon IS NOT NULL
)
SELECT * EXCLUDE (possible), if(possible, 'far_from_zone', 'impossible') AS finding
FROM measured
WHERE NOT possible OR distance_km > 100
