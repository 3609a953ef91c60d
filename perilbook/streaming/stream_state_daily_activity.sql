-- Uses: daily_activity
SELECT
    state_abbr, activity_date,
    earthquake_count, avg_magnitude, max_magnitude, alert_count, severe_alert_count
FROM daily_activity
WHERE earthquake_count > 0 OR alert_count > 0
