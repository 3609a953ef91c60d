-- Uses: costed_usage
WITH named AS (
    SELECT
        *,
        coalesce(
            (
                SELECT n.name FROM job_names AS n
                WHERE n.job_id = u.usage_metadata.job_id
                    AND n.name IS NOT NULL AND n.change_time <= u.usage_start_time
                ORDER BY n.change_time DESC, n.name DESC
                LIMIT 1
            ),
            (
                SELECT n.name FROM flow_names AS n
                WHERE n.pipeline_id = u.usage_metadata.pipeline_id
                    AND n.name IS NOT NULL AND n.change_time <= u.usage_start_time
                ORDER BY n.change_time DESC, n.name DESC
                LIMIT 1
            ),
            '(unattributed)'
        ) AS resource_name
    FROM costed_usage AS u
)
SELECT
    resource_name,
    date_trunc('month', usage_date)::DATE AS "month",
    count(*) AS records,
    count(*) - count(cost_usd) AS uncosted_records,
    coalesce(sum(cost_usd), 0) AS cost_usd
FROM named
GROUP BY ALL
