-- Uses: latest_quakes
SELECT
    state_abbr,
    date_trunc('month', event_time)::DATE AS month,
    count(*) AS quakes,
    count(*) FILTER (delay <= 3600) AS within_an_hour,
    count(*) FILTER (delay > 86400) AS over_a_day,
    count(*) FILTER (first_seen::DATE > event_time::DATE) AS on_a_later_date,
    avg(delay) AS mean_delay_seconds,
    max(delay) AS max_delay_seconds
FROM (SELECT *, floor((epoch_us(first_seen) - epoch_us(event_time)) / 1e6)::BIGINT AS delay FROM latest_quakes)
GROUP BY state_abbr, month
