-- Uses: usage_prices
SELECT
    record_id,
    usage_date,
    make_timestamp(epoch_us(usage_start_time)) AS usage_start_time,
    sku_name,
    usage_quantity,
    coalesce(job.name, flow.name) AS resource_name,
    unit_price_usd,
    usage_quantity * unit_price_usd AS cost_usd
FROM (SELECT record_id FROM compute_usage) AS exported
JOIN usage_prices USING (record_id)
LEFT JOIN job_names AS job ON job.job_id = usage_metadata.job_id
LEFT JOIN flow_names AS flow ON flow.pipeline_id = usage_metadata.pipeline_id
WHERE regexp_matches(job.name, 'hazard_ingestion_job|storm_events_etl|gold_etl')
    OR regexp_matches(flow.name, 'dlt_earthquakes_pipeline|dlt_alerts_pipeline|dlt_gold_pipeline')
