-- The valid lines with their times, in this century, their dollars and their score.
-- Uses: valid_storm_lines
WITH parsed AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(written, '\d\d-[A-Za-z]{3}-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(written[:7] || '20' || written[8:], '%d-%b-%Y %H:%M:%S')
            END
            FOR written IN [begin_date_time, end_date_time]
        ] AS times,
        [
            TRY_CAST(regexp_extract(coalesce(written, '0'), '^\d*\.?\d+') AS DOUBLE)
            * CASE lower(right(written, 1))
                WHEN 'k' THEN 1e3 WHEN 'm' THEN 1e6 WHEN 'b' THEN 1e9 ELSE 1
            END
            FOR written IN [damage_property, damage_crops]
        ] AS dollars
    FROM valid_storm_lines
)
SELECT
    * EXCLUDE (times, dollars),
    times[1] AS begin_time,
    times[2] AS end_time,
    coalesce(begin_time <= '2025-01-01' AND coalesce(end_time >= begin_time, true), false) AS plausible,
    dollars[1] AS damage_property_usd,
    dollars[2] AS damage_crops_usd,
    dollars[1] + dollars[2] AS damage_total_usd,
    1e2 * coalesce(deaths_direct, 0) + 1e1 * coalesce(injuries_direct, 0)
        + coalesce(damage_total_usd, 0) / 1e6 AS severity_score
FROM parsed
