-- Uses: valid_storm_lines
WITH arrivals AS (
    SELECT l.file_created, l.event_id, count(*) AS lines, count(v.line_id) AS valid_lines
    FROM storm_rows AS l
    LEFT JOIN valid_storm_lines AS v ON v.line_id = l.line_id
    GROUP BY ALL
),
merges AS (
    SELECT
        file_created,
        sum(lines)::BIGINT AS lines,
        sum(valid_lines)::BIGINT AS valid_lines,
        count(*) FILTER (first_stored = file_created) AS inserted,
        count(*) FILTER (first_stored < file_created AND valid_lines > 0) AS replaced,
        count(*) FILTER (first_stored < file_created AND valid_lines = 0) AS failed_corrections
    FROM arrivals
    LEFT JOIN (
        SELECT event_id, min(file_created) AS first_stored FROM valid_storm_lines GROUP BY ALL
    ) USING (event_id)
    GROUP BY file_created
),
held AS (
    SELECT m.file_created, v.deaths_direct
    FROM merges AS m
    JOIN valid_storm_lines AS v ON v.file_created <= m.file_created
    QUALIFY row_number() OVER (
        PARTITION BY m.file_created, v.event_id ORDER BY v.file_created DESC, v.line_id DESC
    ) = 1
)
SELECT
    m.*,
    count(h.file_created) AS table_rows,
    coalesce(sum(h.deaths_direct), 0)::BIGINT AS table_deaths_direct
FROM merges AS m
LEFT JOIN held AS h ON h.file_created = m.file_created
GROUP BY ALL
