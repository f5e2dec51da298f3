SELECT *, 2 * 6371 * asin(sqrt(
    sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
    + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2)) AS km
FROM lake_trips
WHERE {{starts_in_city}} AND {{ends_in_city}}
