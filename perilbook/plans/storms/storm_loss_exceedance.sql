-- Uses: cleaned_storms
SELECT
    event_id,
    loss_usd,
    row_number() OVER in_order AS "position",
    sum(loss_usd) OVER in_order / sum(loss_usd) OVER () AS cumulative_share,
    count(*) OVER (ORDER BY loss_usd DESC)
        / (SELECT count(DISTINCT event_year) FROM cleaned_storms) AS events_per_year
FROM (SELECT event_id, round(damage_total_usd, 2) AS loss_usd FROM cleaned_storms)
WHERE loss_usd > 0
WINDOW in_order AS (ORDER BY loss_usd DESC, event_id)
