-- Uses: early_storms, cleaned_storms, storm_events, storm_flags
WITH flagged AS (
    SELECT count(*) FILTER (file_created < '2024-07-01') AS early, count(*) AS overall
    FROM storm_rows
    SEMI JOIN storm_flags USING (line_id)
)
SELECT
    1 AS run,
    year(begin_time)::INT AS event_year,
    count(*) AS events,
    coalesce(sum(damage_total_usd), 0) AS damage_total_usd,
    (SELECT count(*) FROM early_storms) AS bronze_rows,
    (SELECT early FROM flagged) AS quarantine_rows
FROM early_storms
WHERE plausible
GROUP BY event_year
UNION ALL
SELECT
    2,
    event_year,
    count(*),
    coalesce(sum(damage_total_usd), 0),
    (SELECT count(*) FROM storm_events),
    (SELECT early + overall FROM flagged)
FROM cleaned_storms
GROUP BY event_year
