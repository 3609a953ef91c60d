-- Uses: feed_polls
WITH judged AS (
    SELECT source, collector, fetched_at, json_type(document, '$.features') IS NOT DISTINCT FROM 'ARRAY' AS good
    FROM feed_polls
),
pauses AS (
    SELECT
        source,
        collector,
        fetched_at AS gap_start,
        lead(fetched_at) OVER (PARTITION BY source, collector ORDER BY fetched_at) AS gap_end
    FROM (SELECT DISTINCT * FROM judged WHERE good)
)
SELECT
    *,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    (
        SELECT count(*)
        FROM judged AS j
        WHERE j.source = p.source AND j.collector = p.collector
            AND j.fetched_at > p.gap_start AND j.fetched_at < p.gap_end
    ) AS failed_polls
FROM pauses AS p
WHERE gap_end > gap_start + INTERVAL 20 MINUTE
