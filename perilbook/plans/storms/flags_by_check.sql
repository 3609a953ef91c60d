-- Uses: storm_flags
SELECT check_name, criticality, count(*) AS flag_count
FROM storm_flags
GROUP BY ALL
