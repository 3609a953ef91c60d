-- Uses: nearby_quakes
SELECT
    id,
    bool_or(is_trigger) AS is_aftershock,
    count(*) FILTER (is_trigger) AS trigger_count,
    first(other_id ORDER BY other_mag DESC, other_time, other_id) FILTER (is_trigger) AS mainshock_id
FROM (SELECT *, other_mag > mag AND other_time < event_time AS is_trigger FROM nearby_quakes)
GROUP BY id
