-- The valid alert features.
-- Uses: alert_features
SELECT * EXCLUDE (failed_rules), severity IN ('Extreme', 'Severe') AS severe
FROM alert_features
WHERE failed_rules = ''
