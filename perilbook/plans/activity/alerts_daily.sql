-- Uses: daily_activity
SELECT state_abbr, activity_date, alert_count, severe_alert_count, state_name
FROM daily_activity
WHERE alert_count > 0
