-- Uses: nearest_zones, alert_zone_coverage, storm_alert_pairs, cleaned_storms
WITH of_quakes AS (
    SELECT ugc, count(*) AS quakes, max(mag) AS max_magnitude FROM nearest_zones WHERE ugc IS NOT NULL GROUP BY ugc
),
of_alerts AS (
    SELECT ugc, sum(alerts)::BIGINT AS alerts, sum(epoch(spell_end) - epoch(spell_start)) / 3600 AS hours
    FROM alert_zone_coverage
    GROUP BY ugc
),
of_storms AS (
    SELECT ugc, count(*) AS storms, sum(deaths_direct)::BIGINT AS deaths, sum(damage_total_usd) AS damage
    FROM (SELECT DISTINCT event_id, ugc FROM storm_alert_pairs)
    JOIN cleaned_storms USING (event_id)
    GROUP BY ugc
)
SELECT
    ugc,
    coalesce(quakes, 0) AS quakes,
    max_magnitude,
    coalesce(alerts, 0) AS alerts,
    coalesce(hours, 0) AS hours_under_alert,
    coalesce(storms, 0) AS storm_events,
    coalesce(deaths, 0) AS deaths_direct,
    coalesce(damage, 0) AS damage_total_usd,
    zone_name
FROM of_quakes
FULL JOIN of_alerts USING (ugc)
FULL JOIN of_storms USING (ugc)
LEFT JOIN zone_points USING (ugc)
