-- Each alert once for every zone that it names.
-- Uses: newest_alerts
SELECT id, severe, effective, expires, unnest(zones) AS ugc
FROM newest_alerts
