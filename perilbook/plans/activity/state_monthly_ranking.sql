-- Uses: daily_activity
WITH sums AS (
    SELECT
        state_abbr,
        date_trunc('month', activity_date)::DATE AS "month",
        sum(earthquake_count)::BIGINT AS earthquake_count,
        sum(severe_alert_count)::BIGINT AS severe_alert_count,
        sum(storm_severity_score_sum) AS storm_severity_score_sum
    FROM daily_activity
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        rank() OVER (same_month ORDER BY earthquake_count DESC)::INT AS earthquake_rank,
        rank() OVER (same_month ORDER BY severe_alert_count DESC)::INT AS alert_rank,
        rank() OVER (same_month ORDER BY round(storm_severity_score_sum, 6) DESC)::INT AS storm_rank
    FROM sums
    WINDOW same_month AS (PARTITION BY "month")
)
SELECT r.*, earlier.storm_rank AS previous_storm_rank
FROM ranked AS r
LEFT JOIN ranked AS earlier
    ON earlier.state_abbr = r.state_abbr AND earlier."month" + INTERVAL 1 MONTH = r."month"
