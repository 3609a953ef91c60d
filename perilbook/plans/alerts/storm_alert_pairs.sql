-- Each storm event in a zone with every alert that covers it, or with none.
-- Uses: cleaned_storms, storm_events, alert_zones
WITH zoned AS (
    SELECT c.event_id, s.state_abbr || e.cz_type || lpad(c.cz_fips::TEXT, 3, '0') AS ugc, c.begin_time
    FROM cleaned_storms AS c
    JOIN storm_events AS e USING (event_id)
    JOIN state_codes AS s ON upper(s.state_name) = c.state_name
    WHERE e.cz_type IN ('C', 'Z') AND c.cz_fips BETWEEN 0 AND 999
)
SELECT z.*, a.id, a.effective
FROM zoned AS z
LEFT JOIN alert_zones AS a
    ON a.ugc = z.ugc AND a.effective <= z.begin_time AND z.begin_time < a.expires
