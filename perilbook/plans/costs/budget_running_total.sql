-- Uses: priced_usage
WITH daily AS (
    SELECT resource_name, usage_date, coalesce(sum(cost_usd), 0) AS day_cost_usd
    FROM (SELECT unnest([resource_name, '(all)']) AS resource_name, usage_date, cost_usd FROM priced_usage)
    GROUP BY ALL
),
running AS (
    SELECT *, sum(day_cost_usd) OVER (PARTITION BY resource_name ORDER BY usage_date) AS running_cost_usd
    FROM daily
)
SELECT
    *,
    usage_date IS NOT DISTINCT FROM
        min(if(running_cost_usd >= 400, usage_date, NULL)) OVER (PARTITION BY resource_name) AS cap_reached
FROM running
