-- The flat alert features, with the rules that each breaks.
-- Uses: feed_elements
WITH flat AS (
    SELECT
        poll_id,
        pos,
        fetched_at,
        feature ->> '$.properties.id' AS id,
        feature ->> '$.properties.event' AS event,
        feature ->> '$.properties.severity' AS severity,
        feature ->> '$.properties.certainty' AS certainty,
        feature ->> '$.properties.urgency' AS urgency,
        feature ->> '$.properties.headline' AS headline,
        feature ->> '$.properties.areaDesc' AS area_desc,
        upper(left(feature ->> '$.properties.geocode.UGC[0]', 2)) AS state_abbr,
        times[1] AS effective,
        times[2] AS expires,
        feature ->> '$.properties.senderName' AS sender_name,
        feature ->> '$.properties.geocode.UGC[*]' AS zones,
        feature ->> '$.properties.references[*].identifier' AS updates
    FROM (
        SELECT
            *,
            [
                make_timestamp(epoch_us(TRY_CAST(
                    regexp_replace(written, '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ
                )))
                FOR written IN json_extract_string(
                    feature, ['$.properties.effective', '$.properties.expires']
                )
            ] AS times
        FROM feed_elements
        WHERE source = 'alerts'
    )
)
SELECT
    *,
    concat_ws(
        ',',
        if(id IS NULL, 'valid_alert_id', NULL),
        if(effective IS NULL, 'valid_effective', NULL),
        if(event IS NULL, 'valid_event', NULL),
        if(severity IS NULL, 'valid_severity', NULL)
    ) AS failed_rules
FROM flat
