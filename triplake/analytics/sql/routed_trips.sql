SELECT *, floor(100 * pickup_longitude)::INT AS from_x, floor(100 * pickup_latitude)::INT AS from_y,
    floor(100 * dropoff_longitude)::INT AS to_x, floor(100 * dropoff_latitude)::INT AS to_y
FROM ({{city_trips}})
WHERE pickup_datetime IS NOT NULL
