-- Uses: latest_quakes
SELECT
    state_abbr,
    threshold,
    count(*) AS quakes,
    avg(mag) AS mean_mag,
    if(count(*) >= 10, log10(exp(1)) / (avg(mag) - threshold + 0.005), NULL) AS b_value
FROM (SELECT *, unnest(range(2, 21)) / 2 AS threshold FROM latest_quakes)
WHERE state_abbr IS NOT NULL AND event_type = 'earthquake' AND mag >= threshold
GROUP BY state_abbr, threshold
