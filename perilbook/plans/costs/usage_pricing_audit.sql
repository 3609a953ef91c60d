-- Uses: usage_prices
WITH judged AS (
    SELECT
        sku_name,
        usage_quantity,
        make_timestamp(epoch_us(usage_start_time)) AS started,
        CASE
            WHEN count(price_start_time) = 0 THEN 'no_period'
            WHEN count(price_start_time) > 1 THEN 'overlap'
            WHEN count(unit_price_usd) = 0 THEN 'no_amount'
            ELSE 'priced'
        END AS finding
    FROM usage_prices
    GROUP BY record_id, sku_name, usage_quantity, usage_start_time
)
SELECT
    sku_name,
    finding,
    count(*) AS records,
    coalesce(sum(usage_quantity), 0) AS usage_quantity,
    min(started) AS first_usage,
    max(started) AS last_usage
FROM judged
GROUP BY ALL
