-- Uses: located_storms
SELECT
    state_abbr,
    event_year,
    count(*) AS events,
    coalesce(sum(deaths_direct), 0)::BIGINT AS deaths_direct,
    coalesce(sum(damage_total_usd), 0) AS damage_total_usd
FROM located_storms
GROUP BY ALL
