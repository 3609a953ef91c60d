-- Each usage record once, at the one price that applies to it.
-- Uses: usage_prices
SELECT *, usage_quantity * unit_price_usd AS cost_usd
FROM usage_prices
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY unit_price_usd IS NULL, price_start_time DESC, unit_price_usd DESC
) = 1
