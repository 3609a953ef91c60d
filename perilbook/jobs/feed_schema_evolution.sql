-- Uses: feed_polls, feed_elements
WITH objects AS (
    SELECT source, 'document' AS level, fetched_at, document AS members FROM feed_polls
    UNION ALL
    SELECT source, 'properties', fetched_at, json_extract(feature, '$.properties') FROM feed_elements
)
SELECT source, level, field, count(*) AS filled_count, min(fetched_at) AS first_fetched_at
FROM (SELECT *, unnest(json_keys(members)) AS field FROM objects)
WHERE json_type(members, '$."' || field || '"') != 'NULL'
GROUP BY ALL
