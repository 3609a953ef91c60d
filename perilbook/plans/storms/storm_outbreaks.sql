-- Every event passes its id on along the links, to events with a greater one.
-- Uses: cleaned_storms, storm_events
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT c.*, e.begin_lat, e.begin_lon
    FROM cleaned_storms AS c
    JOIN storm_events AS e USING (event_id)
    WHERE abs(e.begin_lat) <= 90 AND abs(e.begin_lon) <= 180
),
links AS MATERIALIZED (
    SELECT a.event_id, b.event_id AS other_id
    FROM placed AS a
    JOIN placed AS b
        ON b.begin_time BETWEEN a.begin_time - INTERVAL 1 HOUR AND a.begin_time + INTERVAL 1 HOUR
    WHERE 2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.begin_lat - a.begin_lat) / 2) ** 2
        + cos(radians(a.begin_lat)) * cos(radians(b.begin_lat))
        * sin(radians(b.begin_lon - a.begin_lon) / 2) ** 2
    ))) <= 50
),
reached AS (
    SELECT event_id, event_id AS origin FROM links GROUP BY event_id HAVING min(other_id) = event_id
    UNION
    SELECT l.other_id, r.origin
    FROM reached AS r
    JOIN links AS l ON l.event_id = r.event_id AND l.other_id > r.origin
)
SELECT
    outbreak_id,
    count(*) AS events,
    count(DISTINCT state_name) AS states,
    min(begin_time) AS first_begin,
    max(begin_time) AS last_begin,
    sum(coalesce(deaths_direct, 0))::BIGINT AS deaths_direct,
    sum(coalesce(damage_total_usd, 0)) AS damage_total_usd
FROM placed
JOIN (SELECT event_id, min(origin) AS outbreak_id FROM reached GROUP BY event_id) USING (event_id)
GROUP BY outbreak_id
HAVING count(*) >= 3
