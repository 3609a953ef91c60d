-- A spell starts where no earlier alert of the zone reaches.
-- Uses: alert_zones
WITH timed AS (SELECT * FROM alert_zones WHERE expires > effective),
spell_starts AS (
    SELECT DISTINCT ugc, effective AS spell_start
    FROM timed AS a
    WHERE NOT EXISTS (
        SELECT 1 FROM timed AS b
        WHERE b.ugc = a.ugc AND b.effective < a.effective AND b.expires >= a.effective
    )
)
SELECT
    t.ugc,
    spell_start,
    max(expires) AS spell_end,
    count(*) AS alerts,
    count(*) FILTER (severe) AS severe_alerts
FROM timed AS t
ASOF JOIN spell_starts AS s ON s.ugc = t.ugc AND t.effective >= s.spell_start
GROUP BY ALL
