-- Uses: feed_polls, feed_elements, storm_events, cleaned_storms, daily_activity
WITH layers AS (
    SELECT
        source,
        (SELECT count(*) FROM feed_polls AS p WHERE p.source = f.source) AS input_rows,
        (SELECT count(document) FROM feed_polls AS p WHERE p.source = f.source) AS bronze_rows,
        (SELECT count(*) FROM feed_elements AS e WHERE e.source = f.source) AS bronze_records,
        silver_rows
    FROM (
        SELECT 'earthquakes' AS source, count(*) AS silver_rows FROM quake_sightings
        UNION ALL
        SELECT 'alerts', count(*) FROM alert_sightings
    ) AS f
    UNION ALL
    SELECT 'storms', (SELECT count(*) FROM storm_rows), count(*), count(*), (SELECT count(*) FROM cleaned_storms)
    FROM storm_events
),
counted AS (
    SELECT
        state_abbr,
        unnest(['earthquakes', 'alerts', 'storms']) AS source,
        unnest([earthquake_count, alert_count, storm_event_count]) AS records
    FROM daily_activity
)
SELECT
    l.*,
    coalesce(sum(records), 0)::BIGINT AS gold_records,
    count(records) AS gold_rows,
    count(DISTINCT state_abbr) AS states
FROM layers AS l
LEFT JOIN counted AS c ON c.source = l.source AND c.records > 0
GROUP BY ALL
