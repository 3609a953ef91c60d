-- The cleaned storms as they stood after each publication, for the years that it had a line on.
-- Uses: valued_storm_lines
WITH known AS (
    SELECT published, l.*, if(plausible, year(begin_time)::INT, NULL) AS event_year
    FROM (SELECT DISTINCT file_created AS published FROM valued_storm_lines)
    JOIN valued_storm_lines AS l ON l.file_created <= published
    QUALIFY row_number() OVER (PARTITION BY published, event_id ORDER BY file_created DESC, line_id DESC) = 1
),
touched AS (
    SELECT DISTINCT published, unnest([event_year, year_before]) AS event_year
    FROM (SELECT *, lag(event_year) OVER (PARTITION BY event_id ORDER BY published) AS year_before FROM known)
    WHERE file_created = published
),
standing AS (
    SELECT
        event_year,
        published AS file_created,
        count(event_id) AS events,
        coalesce(sum(deaths_direct), 0)::BIGINT AS deaths_direct,
        coalesce(sum(damage_total_usd::DECIMAL(28, 6)), 0) AS damage
    FROM touched
    LEFT JOIN known USING (published, event_year)
    WHERE event_year IS NOT NULL
    GROUP BY event_year, published
)
SELECT
    * EXCLUDE (damage),
    damage::DOUBLE AS damage_total_usd,
    damage::DOUBLE / nullif(lag(damage) OVER (PARTITION BY event_year ORDER BY file_created), 0) AS damage_factor
FROM standing
