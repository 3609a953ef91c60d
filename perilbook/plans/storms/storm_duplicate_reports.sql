-- Uses: cleaned_storms, storm_events
WITH marked AS (
    SELECT c.*, e.cz_type, begin_time - lag(begin_time) OVER alike > INTERVAL 10 MINUTES AS starts_run
    FROM cleaned_storms AS c
    JOIN storm_events AS e USING (event_id)
    WHERE e.cz_type IS NOT NULL AND c.cz_fips IS NOT NULL
    WINDOW alike AS (PARTITION BY state_name, e.cz_type, c.cz_fips, c.event_type ORDER BY begin_time)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER alike AS run
    FROM marked
    WINDOW alike AS (PARTITION BY state_name, cz_type, cz_fips, event_type ORDER BY begin_time)
)
SELECT
    state_name, cz_type, cz_fips, event_type,
    min(begin_time) AS first_begin,
    max(begin_time) AS last_begin,
    min(event_id) AS first_event_id,
    count(*) AS reports,
    coalesce(sum(deaths_direct) - max(deaths_direct), 0)::BIGINT AS excess_deaths_direct,
    coalesce(sum(damage_total_usd) - max(damage_total_usd), 0) AS excess_damage_total_usd
FROM numbered
GROUP BY state_name, cz_type, cz_fips, event_type, run
HAVING count(*) > 1
