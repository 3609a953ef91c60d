-- Uses: priced_usage
SELECT usage_date, sum(cost_usd) AS total_cost_usd
FROM priced_usage
GROUP BY ALL
