-- Uses: cleaned_storms
SELECT *, total_usd / nullif(sum(total_usd) OVER (PARTITION BY event_year), 0) AS damage_share
FROM (
    SELECT
        event_year,
        event_type,
        count(*) AS events,
        sum(coalesce(deaths_direct, 0)::BIGINT + coalesce(deaths_indirect, 0))::BIGINT AS deaths,
        sum(coalesce(injuries_direct, 0)::BIGINT + coalesce(injuries_indirect, 0))::BIGINT AS injuries,
        sum(coalesce(damage_property_usd, 0)) AS property_usd,
        sum(coalesce(damage_crops_usd, 0)) AS crops_usd,
        sum(coalesce(damage_total_usd, 0)) AS total_usd
    FROM cleaned_storms
    GROUP BY ALL
)
