-- Uses: feed_polls, quake_sightings, alert_sightings
WITH days AS (
    SELECT
        source,
        fetched_at::DATE AS fetch_date,
        count(*) AS snapshots,
        coalesce(sum(json_array_length(document, '$.features')), 0)::BIGINT AS features
    FROM feed_polls
    WHERE document IS NOT NULL
    GROUP BY ALL
),
cleaned AS (
    SELECT source, fetched_at::DATE AS fetch_date, count(*) AS cleaned_rows, count(DISTINCT id) AS distinct_ids
    FROM (
        SELECT 'earthquakes' AS source, fetched_at, id FROM quake_sightings
        UNION ALL
        SELECT 'alerts', fetched_at, id FROM alert_sightings
    )
    GROUP BY ALL
)
SELECT
    source,
    fetch_date,
    if(fetch_date < max(fetch_date) OVER (PARTITION BY source), snapshots, 0) AS archived_snapshots,
    snapshots - archived_snapshots AS landed_files,
    features,
    coalesce(cleaned_rows, 0) AS cleaned_rows,
    coalesce(distinct_ids, 0) AS distinct_ids
FROM days
LEFT JOIN cleaned USING (source, fetch_date)
