-- Uses: quake_features, alert_features
SELECT 'earthquakes' AS source, poll_id, pos, id, failed_rules FROM quake_features WHERE failed_rules != ''
UNION ALL
SELECT 'alerts', poll_id, pos, id, failed_rules FROM alert_features WHERE failed_rules != ''
