WITH medians AS (
    SELECT *, if(count(paid) OVER route >= 5, median(paid) OVER route, NULL) AS on_route,
        median(paid) OVER (PARTITION BY floor(km)) AS at_distance
    FROM (
        SELECT *, if(fare_amount > 0 AND isfinite(fare_amount), fare_amount, NULL) AS paid
        FROM ({{city_trips}})
    )
    WINDOW route AS (PARTITION BY floor(50 * pickup_longitude), floor(50 * pickup_latitude),
        floor(50 * dropoff_longitude), floor(50 * dropoff_latitude))
)
SELECT key, pickup_datetime, coalesce(on_route, at_distance) AS estimated_fare,
    CASE WHEN on_route IS NOT NULL THEN 'route' WHEN at_distance IS NOT NULL THEN 'distance' END
        AS basis
FROM medians
WHERE fare_amount IS NULL OR isnan(fare_amount) OR fare_amount = 0
