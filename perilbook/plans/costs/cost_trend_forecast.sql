-- Uses: priced_usage
WITH numbered AS (SELECT *, usage_date - min(usage_date) OVER () AS day_number FROM priced_usage),
resource_days AS (
    SELECT resource_name, unnest((SELECT generate_series(0, max(day_number)) FROM numbered)) AS day_number
    FROM (SELECT DISTINCT resource_name FROM numbered)
),
series AS (
    SELECT resource_name, day_number, coalesce(sum(cost_usd), 0) AS spent
    FROM resource_days
    LEFT JOIN numbered USING (resource_name, day_number)
    GROUP BY ALL
),
fits AS (
    SELECT
        resource_name,
        avg(spent) AS mean_daily_usd,
        if(count(*) > 1, regr_slope(spent, day_number), 0) AS slope_usd,
        if(count(*) > 1, regr_intercept(spent, day_number), avg(spent)) AS intercept,
        max(day_number) AS last_day
    FROM series
    GROUP BY ALL
)
SELECT
    resource_name,
    mean_daily_usd,
    slope_usd,
    greatest(0, list_sum([intercept + slope_usd * (last_day + n) FOR n IN range(1, 31)])) AS next_30d_usd
FROM fits
