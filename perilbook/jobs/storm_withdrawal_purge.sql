-- Uses: storm_lines, cleaned_storms
WITH named AS (
    SELECT event_id FROM storm_lines QUALIFY file_created = max(file_created) OVER (PARTITION BY file_year)
),
judged AS (
    SELECT *, coalesce(event_id IN (SELECT event_id FROM named), false) AS stays FROM cleaned_storms
)
SELECT
    event_year,
    state_name,
    count(*) FILTER (NOT stays) AS events_removed,
    count(*) FILTER (stays) AS events_left,
    coalesce(sum(deaths_direct) FILTER (NOT stays), 0)::BIGINT AS deaths_removed,
    coalesce(sum(deaths_direct) FILTER (stays), 0)::BIGINT AS deaths_left,
    coalesce(sum(damage_total_usd) FILTER (NOT stays), 0) AS damage_removed_usd,
    coalesce(sum(damage_total_usd) FILTER (stays), 0) AS damage_left_usd
FROM judged
GROUP BY ALL
