-- The polls of both feeds. The document is null unless the payload is one whole JSON object.
SELECT
    source,
    poll_id,
    collector,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    payload,
    CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS document
FROM (
    SELECT 'earthquakes' AS source, poll_id, collector, fetched_at, payload FROM quake_polls
    UNION ALL
    SELECT 'alerts', poll_id, collector, fetched_at, payload FROM alert_polls
)
