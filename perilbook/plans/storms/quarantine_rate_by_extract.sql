-- Uses: storm_flags
WITH editions AS (
    SELECT
        file_year,
        file_created,
        count(*) AS lines,
        count(*) FILTER (worst = 'error') AS error_lines,
        count(*) FILTER (worst = 'warn') AS warning_lines,
        100 * count(worst) / count(*) AS flagged_pct
    FROM storm_rows
    LEFT JOIN (SELECT line_id, min(criticality) AS worst FROM storm_flags GROUP BY ALL) USING (line_id)
    GROUP BY ALL
)
SELECT *, lag(flagged_pct) OVER (PARTITION BY file_year ORDER BY file_created) AS previous_flagged_pct
FROM editions
