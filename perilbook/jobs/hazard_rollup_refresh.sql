-- Uses: daily_activity, quake_sightings, alert_sightings, early_storms
WITH early_days AS (
    SELECT state_abbr, event_time::DATE AS activity_date FROM quake_sightings WHERE fetched_at < '2024-07-01'
    UNION
    SELECT state_abbr, effective::DATE FROM alert_sightings WHERE fetched_at < '2024-07-01'
    UNION
    SELECT state_abbr, begin_time::DATE
    FROM early_storms
    JOIN state_codes ON upper(state_name) = state
    WHERE plausible
)
SELECT
    state_abbr,
    activity_date,
    CASE
        WHEN early.state_abbr IS NULL THEN 'added'
        WHEN late.state_abbr IS NULL THEN 'removed'
        ELSE 'kept'
    END AS status,
    late.* EXCLUDE (state_abbr, activity_date, state_name)
FROM (SELECT * FROM early_days SEMI JOIN state_codes USING (state_abbr)) AS early
FULL JOIN daily_activity AS late USING (state_abbr, activity_date)
