-- Uses: daily_activity
SELECT * FROM daily_activity
