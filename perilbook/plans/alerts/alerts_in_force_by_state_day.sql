-- Uses: alert_zones
WITH alert_days AS (
    SELECT
        *,
        unnest(generate_series(
            effective::DATE,
            if(expires > effective, expires - INTERVAL 1 MICROSECOND, effective)::DATE,
            INTERVAL 1 DAY
        ))::DATE AS activity_date
    FROM alert_zones
)
SELECT
    state_abbr,
    activity_date,
    count(DISTINCT id) AS alerts,
    count(DISTINCT id) FILTER (severe) AS severe_alerts,
    count(DISTINCT id) FILTER (effective::DATE = activity_date) AS new_alerts,
    count(DISTINCT ugc) AS zones
FROM alert_days
JOIN state_codes ON state_abbr = left(ugc, 2)
GROUP BY ALL
