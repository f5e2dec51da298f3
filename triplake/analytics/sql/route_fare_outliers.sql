SELECT key, pickup_datetime, fare_amount, count(*) OVER route AS route_trips,
    median(fare_amount) OVER route AS route_median
FROM ({{city_trips}})
WHERE fare_amount > 0 AND isfinite(fare_amount)
WINDOW route AS (PARTITION BY floor(50 * pickup_longitude), floor(50 * pickup_latitude),
    floor(50 * dropoff_longitude), floor(50 * dropoff_latitude))
QUALIFY route_trips >= 5 AND (fare_amount > 3 * route_median OR fare_amount < route_median / 4)
