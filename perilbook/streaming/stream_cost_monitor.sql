-- Uses: costed_usage
SELECT
    usage_date,
    sku_name,
    count(*) AS records,
    count(*) - count(cost_usd) AS uncosted_records,
    coalesce(sum(cost_usd), 0) AS cost_usd
FROM costed_usage
GROUP BY ALL
