-- Uses: storm_lines
WITH standing AS (
    SELECT file_year, file_created, event_id, to_json(l) AS fields
    FROM storm_lines AS l
    WHERE event_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_year, file_created, event_id)
),
steps AS (
    SELECT *, lag(file_created) OVER (PARTITION BY file_year ORDER BY file_created) AS previous_created
    FROM (SELECT DISTINCT file_year, file_created FROM storm_lines)
    QUALIFY previous_created IS NOT NULL
),
newer AS (SELECT * FROM steps JOIN standing USING (file_year, file_created)),
older AS (
    SELECT p.*, s.event_id, s.fields
    FROM steps AS p
    JOIN standing AS s ON s.file_year = p.file_year AND s.file_created = p.previous_created
),
compared AS (
    SELECT
        file_year,
        file_created,
        event_id,
        previous_created,
        CASE
            WHEN older.fields IS NULL THEN 'added'
            WHEN newer.fields IS NULL THEN 'withdrawn'
            ELSE 'changed'
        END AS change,
        list_sort([
            field FOR field IN json_keys(newer.fields)
            IF field NOT IN ('line_id', 'source_file', 'file_created')
                AND json_extract(newer.fields, field)::TEXT != json_extract(older.fields, field)::TEXT
        ]) AS differing
    FROM newer
    FULL JOIN older USING (file_year, file_created, previous_created, event_id)
)
SELECT
    * EXCLUDE (differing),
    if(change = 'changed', array_to_string(differing, ','), NULL) AS changed_columns
FROM compared
WHERE change != 'changed' OR len(differing) > 0
