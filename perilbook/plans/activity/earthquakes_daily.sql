-- Uses: daily_activity
SELECT state_abbr, activity_date, earthquake_count, avg_magnitude, max_magnitude, state_name
FROM daily_activity
WHERE earthquake_count > 0
