-- Uses: storm_events, storm_flags
SELECT *, 100 * quarantine_count / nullif(bronze_count + quarantine_count, 0) AS quarantine_rate_pct
FROM (
    SELECT
        (SELECT count(*) FROM storm_events) AS bronze_count,
        (SELECT count(DISTINCT line_id) FROM storm_flags) AS quarantine_count
)
