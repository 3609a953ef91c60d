-- Uses: rule_tests
SELECT line_id, rule_name, criticality, event_id
FROM rule_tests
WHERE failed
