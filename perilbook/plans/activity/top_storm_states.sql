-- Uses: daily_activity
SELECT *, row_number() OVER (ORDER BY storm_event_count DESC, state_abbr)::INT AS "position"
FROM (
    SELECT state_abbr, state_name, sum(storm_event_count)::BIGINT AS storm_event_count
    FROM daily_activity
    GROUP BY ALL
)
QUALIFY "position" <= 10
