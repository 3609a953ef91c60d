-- The years 50 to 99 have the same leap days in both centuries, so their times can just be moved.
-- Uses: valued_storm_lines, storm_events
WITH moved AS (
    SELECT * REPLACE (
        if(year(begin_time) >= 2050, begin_time - INTERVAL 100 YEAR, begin_time) AS begin_time,
        if(year(end_time) >= 2050, end_time - INTERVAL 100 YEAR, end_time) AS end_time
    )
    FROM valued_storm_lines
    SEMI JOIN storm_events USING (line_id)
)
SELECT
    event_id, state AS state_name, event_type, begin_time, end_time, damage_total_usd, severity_score,
    year(begin_time)::INT AS event_year,
    NOT plausible AS recovered
FROM moved
WHERE begin_time <= '2025-01-01' AND coalesce(end_time >= begin_time, true)
