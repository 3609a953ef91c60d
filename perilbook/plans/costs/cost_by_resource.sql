-- Uses: priced_usage
SELECT resource_name, sum(cost_usd) AS total_cost_usd
FROM priced_usage
GROUP BY ALL
