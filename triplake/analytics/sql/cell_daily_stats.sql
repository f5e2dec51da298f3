SELECT pickup_datetime::DATE AS date, floor(100 * pickup_longitude)::INT AS cell_x,
    floor(100 * pickup_latitude)::INT AS cell_y, count(*) AS trips, {{passenger_stats}},
    coalesce(sum(fare_amount) FILTER (isfinite(fare_amount)), 0) AS fare_total
FROM lake_trips
WHERE pickup_datetime IS NOT NULL AND {{starts_in_city}}
GROUP BY ALL
