-- Uses: daily_activity
WITH first_days AS (
    SELECT a.state_abbr, a.activity_date AS start_date
    FROM daily_activity AS a
    ANTI JOIN daily_activity AS b
        ON b.state_abbr = a.state_abbr AND b.activity_date = a.activity_date - 1
)
SELECT
    a.state_abbr,
    start_date,
    max(activity_date) AS end_date,
    count(*)::INT AS days,
    sum(earthquake_count)::BIGINT AS earthquake_count,
    sum(alert_count)::BIGINT AS alert_count,
    sum(storm_event_count)::BIGINT AS storm_event_count,
    sum(storm_damage_total_usd) AS storm_damage_total_usd,
    count(*) FILTER (
        sign(earthquake_count) + sign(alert_count) + sign(storm_event_count) >= 2
    )::INT AS multi_hazard_days
FROM daily_activity AS a
ASOF JOIN first_days AS f ON f.state_abbr = a.state_abbr AND a.activity_date >= f.start_date
GROUP BY a.state_abbr, start_date
