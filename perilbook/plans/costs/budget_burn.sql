-- Uses: priced_usage
SELECT sum(cost_usd) AS total_cost_usd, sum(cost_usd) / 400 * 100 AS pct_of_cap, count(*) AS record_count
FROM priced_usage
