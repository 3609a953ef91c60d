-- Uses: storm_events
SELECT * FROM storm_events
