-- Uses: cleaned_storms, storm_events
SELECT
    episode_id,
    count(*) AS events,
    count(DISTINCT state_name) AS states,
    min(begin_time) AS first_begin,
    max(coalesce(end_time, begin_time)) AS last_end,
    sum(coalesce(deaths_direct, 0))::BIGINT AS deaths_direct,
    sum(coalesce(damage_total_usd, 0)) AS damage_total_usd,
    first(event_type ORDER BY of_this_type DESC, event_type) AS main_type,
    first(event_id ORDER BY round(severity_score, 6) DESC, event_id) AS worst_event_id
FROM (
    SELECT c.*, e.episode_id, count(*) OVER (PARTITION BY e.episode_id, c.event_type) AS of_this_type
    FROM cleaned_storms AS c
    JOIN storm_events AS e USING (event_id)
    WHERE e.episode_id IS NOT NULL
)
GROUP BY episode_id
