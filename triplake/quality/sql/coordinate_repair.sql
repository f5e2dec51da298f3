WITH readings AS (
    SELECT *, [
        [reading FOR reading IN [
            {'x': point[2], 'y': point[1], 'fault': 'swapped'},
            {'x': -point[1], 'y': point[2], 'fault': 'longitude_sign'},
            {'x': point[1] / 10, 'y': point[2], 'fault': 'longitude_decimal'},
            {'x': point[1], 'y': point[2] / 10, 'fault': 'latitude_decimal'}
        ] IF reading.x BETWEEN -74 AND -73 AND reading.y BETWEEN 40.5 AND 41][1]
        FOR point IN [[pickup_longitude, pickup_latitude], [dropoff_longitude, dropoff_latitude]]
    ] AS ends
    FROM lake_trips
)
SELECT key, pickup_datetime,
    coalesce(ends[1].x, pickup_longitude) AS pickup_longitude,
    coalesce(ends[1].y, pickup_latitude) AS pickup_latitude,
    coalesce(ends[2].x, dropoff_longitude) AS dropoff_longitude,
    coalesce(ends[2].y, dropoff_latitude) AS dropoff_latitude,
    ends[1].fault AS pickup_fault, ends[2].fault AS dropoff_fault
FROM readings
WHERE ends[1] IS NOT NULL OR ends[2] IS NOT NULL
