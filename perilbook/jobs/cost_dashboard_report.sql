-- Uses: usage_prices
WITH budgets (budget, suffix, cap) AS (VALUES ('project', '', 400), ('prod', '_prod', 100)),
covered AS (
    SELECT
        budget, cap, usage_date,
        coalesce(job.name, flow.name) AS resource_name,
        usage_quantity * unit_price_usd AS cost_usd
    FROM (SELECT record_id FROM compute_usage) AS exported
    JOIN usage_prices USING (record_id)
    LEFT JOIN job_names AS job ON job.job_id = usage_metadata.job_id
    LEFT JOIN flow_names AS flow ON flow.pipeline_id = usage_metadata.pipeline_id
    JOIN budgets
        ON regexp_matches(job.name, '(hazard_ingestion_job|storm_events_etl|gold_etl)' || suffix)
        OR regexp_matches(flow.name, 'dlt_(earthquakes|alerts|gold)_pipeline' || suffix)
),
panels AS (
    SELECT budget, cap, 'total' AS panel, 'all' AS label, NULL::DOUBLE AS cost_usd, 0 AS records FROM budgets
    UNION ALL SELECT budget, cap, 'total', 'all', cost_usd, 1 FROM covered
    UNION ALL SELECT budget, cap, 'resource', resource_name, cost_usd, 1 FROM covered
    UNION ALL SELECT budget, cap, 'day', usage_date::VARCHAR, cost_usd, 1 FROM covered
)
SELECT
    budget, panel, label,
    sum(cost_usd) AS total_cost_usd,
    sum(cost_usd) / cap * 100 AS pct_of_cap,
    sum(records)::BIGINT AS record_count
FROM panels
GROUP BY budget, cap, panel, label
