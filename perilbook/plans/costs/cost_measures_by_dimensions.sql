-- Uses: priced_usage
SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(resource_name) = 0, 'resource_name', NULL),
        if(grouping(usage_date) = 0, 'usage_date', NULL),
        if(grouping(sku_name) = 0, 'sku_name', NULL)
    ), ''), 'all') AS dimensions,
    resource_name,
    usage_date,
    sku_name,
    sum(cost_usd) AS total_cost_usd,
    sum(cost_usd) / 400 * 100 AS pct_of_cap,
    count(*) AS record_count
FROM priced_usage
GROUP BY CUBE (resource_name, usage_date, sku_name)
