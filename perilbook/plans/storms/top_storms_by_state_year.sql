-- Uses: located_storms
SELECT
    state_abbr,
    event_year,
    row_number() OVER (
        PARTITION BY state_abbr, event_year ORDER BY round(severity_score, 6) DESC, event_id
    )::INT AS "position",
    event_id,
    event_type,
    begin_time,
    severity_score
FROM located_storms
QUALIFY "position" <= 5
