-- Uses: daily_activity
WITH state_days AS (
    SELECT
        state_abbr,
        unnest((
            SELECT generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY)
            FROM daily_activity
        ))::DATE AS activity_date
    FROM state_codes
),
series AS (
    SELECT
        state_abbr,
        activity_date,
        coalesce(earthquake_count + alert_count + storm_event_count, 0) AS activity,
        coalesce(storm_damage_total_usd, 0) AS damage
    FROM state_days
    LEFT JOIN daily_activity USING (state_abbr, activity_date)
)
SELECT
    state_abbr,
    activity_date,
    activity,
    sum(activity) OVER (in_order ROWS 6 PRECEDING)::BIGINT AS activity_7d,
    sum(activity) OVER (in_order ROWS 29 PRECEDING)::BIGINT AS activity_30d,
    sum(damage) OVER (in_order ROWS 29 PRECEDING) AS storm_damage_30d_usd,
    activity >= 5 AND activity > coalesce(
        sum(activity) OVER (in_order ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0
    ) / 10 AS is_spike
FROM series
WINDOW in_order AS (PARTITION BY state_abbr ORDER BY activity_date)
