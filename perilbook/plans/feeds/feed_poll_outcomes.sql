-- Uses: feed_polls
SELECT
    source,
    collector,
    fetched_at::DATE AS fetch_date,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'no_answer'
        WHEN document IS NULL THEN if(regexp_matches(payload, '^\s*\{'), 'broken_document', 'other_answer')
        WHEN json_type(document, '$.features') IS DISTINCT FROM 'ARRAY' THEN 'no_features'
        ELSE 'delivered'
    END AS outcome,
    count(*) AS polls,
    coalesce(sum(json_array_length(document, '$.features')), 0)::BIGINT AS features,
    min(poll_id) AS example_poll_id
FROM feed_polls
GROUP BY ALL
