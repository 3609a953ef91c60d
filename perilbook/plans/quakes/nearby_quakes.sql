-- Each quake with every one within 10 km and 24 hours, itself included.
-- Uses: latest_quakes
SELECT a.id, a.mag, a.event_time, b.id AS other_id, b.mag AS other_mag, b.event_time AS other_time
FROM latest_quakes AS a
JOIN latest_quakes AS b
    ON b.event_time BETWEEN a.event_time - INTERVAL 24 HOUR AND a.event_time + INTERVAL 24 HOUR
WHERE 2 * 6371 * asin(least(1, sqrt(
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
    * sin(radians(b.longitude - a.longitude) / 2) ** 2
))) <= 10
