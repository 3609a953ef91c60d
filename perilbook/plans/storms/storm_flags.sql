-- Every check that a line fails.
-- Uses: storm_lines
SELECT line_id, source_file, event_id, test[1] AS check_name, test[2] AS criticality
FROM (
    SELECT
        *,
        unnest([
            ('event_id_missing', 'error', event_id IS NULL),
            ('state_missing', 'error', state IS NULL),
            ('begin_date_time_missing', 'error', begin_date_time IS NULL),
            ('event_type_missing', 'error', event_type IS NULL),
            ('state_fips_range', 'error', state_fips NOT BETWEEN 1 AND 99),
            ('cz_fips_missing', 'warn', cz_fips IS NULL),
            ('magnitude_range', 'warn', magnitude NOT BETWEEN 0 AND 500),
            ('deaths_direct_range', 'warn', deaths_direct NOT BETWEEN 0 AND 9999)
        ]) AS test
    FROM storm_lines
)
WHERE test[3]
