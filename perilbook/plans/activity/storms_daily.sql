-- Uses: daily_activity
SELECT state_abbr, activity_date, COLUMNS('^storm_'), state_name
FROM daily_activity
WHERE storm_event_count > 0
