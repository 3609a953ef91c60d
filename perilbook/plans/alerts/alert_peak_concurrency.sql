-- Uses: alert_zones
WITH timed AS (
    SELECT DISTINCT state_abbr, id, effective, expires
    FROM alert_zones
    JOIN state_codes ON state_abbr = left(ugc, 2)
    WHERE expires > effective
),
at_each_start AS (
    SELECT a.state_abbr, a.id, a.effective, count(*) AS in_force
    FROM timed AS a
    JOIN timed AS b
        ON b.state_abbr = a.state_abbr AND b.effective <= a.effective AND a.effective < b.expires
    GROUP BY ALL
)
SELECT
    state_abbr,
    count(*) AS alerts,
    max(in_force) AS peak_alerts,
    first(effective ORDER BY in_force DESC, effective) AS peak_at
FROM at_each_start
GROUP BY ALL
