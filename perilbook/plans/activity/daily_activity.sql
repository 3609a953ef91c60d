-- The rollup. The mean magnitude is rounded in whole numbers, from a sum of billionths.
-- Uses: quake_sightings, alert_sightings, located_storms
WITH of_quakes AS (
    SELECT
        state_abbr,
        event_time::DATE AS activity_date,
        count(*) AS quakes,
        sum(round(mag * 1e9)::BIGINT) AS billionths,
        max(mag) AS max_magnitude
    FROM quake_sightings
    GROUP BY ALL
),
of_alerts AS (
    SELECT state_abbr, effective::DATE AS activity_date, count(*) AS alerts, count(*) FILTER (severe) AS severe
    FROM alert_sightings
    GROUP BY state_abbr, activity_date
),
of_storms AS (
    SELECT
        state_abbr,
        begin_time::DATE AS activity_date,
        count(*) AS storms,
        sum(damage_total_usd) AS damage,
        sum(deaths_direct)::BIGINT AS deaths,
        sum(severity_score) AS score
    FROM located_storms
    GROUP BY ALL
)
SELECT
    state_abbr,
    activity_date,
    coalesce(quakes, 0) AS earthquake_count,
    sign(billionths) * ((abs(billionths) + 5000000 * quakes) // (10000000 * quakes)) / 100 AS avg_magnitude,
    max_magnitude,
    coalesce(alerts, 0) AS alert_count,
    coalesce(severe, 0) AS severe_alert_count,
    coalesce(storms, 0) AS storm_event_count,
    coalesce(damage, 0) AS storm_damage_total_usd,
    coalesce(deaths, 0) AS storm_deaths_direct,
    coalesce(score, 0) AS storm_severity_score_sum,
    state_name
FROM of_quakes
FULL JOIN of_alerts USING (state_abbr, activity_date)
FULL JOIN of_storms USING (state_abbr, activity_date)
JOIN state_codes USING (state_abbr)
