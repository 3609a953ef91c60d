-- Uses: feed_polls
SELECT
    source,
    poll_id,
    document IS NOT NULL AS landed,
    if(landed, source || strftime(fetched_at, '/raw/year=%Y/month=%m/day=%d'), NULL) AS folder,
    if(landed, coalesce(json_array_length(document, '$.features'), 0), NULL)::INT AS feature_count
FROM feed_polls
