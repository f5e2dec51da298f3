WITH zoned AS (
    SELECT *, (SELECT min(zone_id) FROM service_zones WHERE {{starts_in_box}}) AS from_zone,
        (SELECT min(zone_id) FROM service_zones
         WHERE dropoff_longitude BETWEEN longitude_min AND longitude_max
            AND dropoff_latitude BETWEEN latitude_min AND latitude_max
            AND NOT isnan(longitude_max) AND NOT isnan(latitude_max)) AS to_zone
    FROM lake_trips
)
SELECT from_zone, to_zone, count(*) AS trips,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    avg(fare_amount) FILTER (fare_amount > 0 AND isfinite(fare_amount)) AS average_fare,
    count(*) / sum(count(*)) OVER (PARTITION BY from_zone) AS origin_share
FROM zoned
WHERE from_zone IS NOT NULL AND to_zone IS NOT NULL
GROUP BY from_zone, to_zone
