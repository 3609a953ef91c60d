-- Each distinct usage record with every dollar price in force, or with none.
SELECT u.*, p.price_start_time, p.pricing['default'] AS unit_price_usd
FROM (SELECT DISTINCT * FROM compute_usage) AS u
LEFT JOIN (SELECT * FROM list_prices WHERE currency_code = 'USD') AS p
    ON p.sku_name = u.sku_name
    AND p.price_start_time <= u.usage_start_time
    AND coalesce(u.usage_start_time < p.price_end_time, true)
