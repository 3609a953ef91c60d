-- Uses: daily_activity
SELECT *, row_number() OVER (ORDER BY earthquake_count DESC, state_abbr)::INT AS "position"
FROM (
    SELECT state_abbr, state_name, sum(earthquake_count)::BIGINT AS earthquake_count
    FROM daily_activity
    GROUP BY ALL
)
QUALIFY "position" <= 10
