-- Every element of every document's features.
-- Uses: feed_polls
SELECT
    source,
    poll_id,
    fetched_at,
    (generate_subscripts(features, 1) - 1)::INT AS pos,
    unnest(features) AS feature
FROM (SELECT * EXCLUDE (document), json_extract(document, '$.features[*]') AS features FROM feed_polls)
