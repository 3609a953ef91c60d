-- Uses: priced_usage, costed_usage, usage_prices
WITH exported AS (SELECT record_id FROM compute_usage SEMI JOIN priced_usage USING (record_id)),
stages AS (
    SELECT 1 AS stage, usage_date, cost_usd FROM costed_usage SEMI JOIN exported USING (record_id)
    UNION ALL
    SELECT 2, usage_date, cost_usd FROM costed_usage JOIN exported USING (record_id)
    UNION ALL
    SELECT 3, usage_date, usage_quantity * unit_price_usd FROM usage_prices JOIN exported USING (record_id)
    UNION ALL
    SELECT 4, usage_date, cost_usd FROM priced_usage
),
months AS (
    SELECT
        date_trunc('month', usage_date)::DATE AS month,
        coalesce(sum(cost_usd) FILTER (stage = 1), 0) AS once,
        coalesce(sum(cost_usd) FILTER (stage = 2), 0) AS all_copies,
        coalesce(sum(cost_usd) FILTER (stage = 3), 0) AS all_prices,
        coalesce(sum(cost_usd) FILTER (stage = 4), 0) AS all_names
    FROM stages
    GROUP BY month
)
SELECT
    month,
    all_names AS budget_view_usd,
    once AS spent_usd,
    all_copies - once AS repeated_records_usd,
    all_prices - all_copies AS overlapping_prices_usd,
    all_names - all_prices AS name_versions_usd
FROM months
