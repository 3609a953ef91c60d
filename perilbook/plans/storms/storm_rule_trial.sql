-- Uses: rule_tests
SELECT
    r.rule_name,
    r.criticality,
    CASE
        WHEN r.check_function NOT IN (
            'is_not_null', 'is_not_null_and_not_empty', 'is_in_range', 'is_in_list'
        ) THEN 'unknown_check'
        WHEN r.column_name NOT IN (SELECT column_name FROM (DESCRIBE storm_rows)) THEN 'unknown_column'
        ELSE 'applied'
    END AS status,
    coalesce(t.tested, 0) AS tested,
    coalesce(t.failed, 0) AS failed,
    100 * t.failed / t.tested AS failed_pct
FROM quality_rules AS r
LEFT JOIN (
    SELECT rule_name, count(*) AS tested, count(*) FILTER (failed) AS failed
    FROM rule_tests
    GROUP BY rule_name
) AS t USING (rule_name)
