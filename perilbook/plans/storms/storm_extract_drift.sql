-- Uses: storm_lines
WITH cells AS (
    SELECT
        file_year,
        file_created,
        unnest(['state', 'event_type', 'cz_type']) AS column_name,
        unnest([state, event_type, cz_type]) AS value
    FROM storm_lines
),
counts AS (
    SELECT
        e.file_year,
        e.file_created,
        column_name,
        count(*) FILTER (c.file_year = e.file_year AND c.file_created = e.file_created) AS own,
        count(*) - own AS others
    FROM (SELECT DISTINCT file_year, file_created, column_name FROM cells) AS e
    JOIN cells AS c USING (column_name)
    GROUP BY e.file_year, e.file_created, column_name, value
),
shares AS (
    SELECT *, own / sum(own) OVER edition - others / nullif(sum(others) OVER edition, 0) AS difference
    FROM counts
    WINDOW edition AS (PARTITION BY file_year, file_created, column_name)
)
SELECT
    file_year,
    file_created,
    column_name,
    sum(own)::BIGINT AS lines,
    coalesce(sum(own) FILTER (others = 0), 0)::BIGINT AS novel_lines,
    sum(abs(difference)) / 2 AS drift
FROM shares
GROUP BY file_year, file_created, column_name
