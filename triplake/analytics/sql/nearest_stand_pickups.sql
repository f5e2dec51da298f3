WITH stands AS (
    SELECT zone_id, stand_longitude, stand_latitude FROM service_zones
    WHERE abs(stand_longitude) <= 180 AND abs(stand_latitude) <= 90
), assigned AS (
    SELECT unnest(min({
        'km': 2 * 6371 * asin(sqrt(sin(radians(stand_latitude - pickup_latitude) / 2) ** 2
            + cos(radians(pickup_latitude)) * cos(radians(stand_latitude))
                * sin(radians(stand_longitude - pickup_longitude) / 2) ** 2)),
        'zone_id': zone_id}))
    FROM (SELECT row_number() OVER () AS trip, * FROM lake_trips WHERE {{starts_in_city}}), stands
    GROUP BY trip
)
SELECT zone_id, count(km) AS pickups, count(*) FILTER (km <= 0.25) AS within_250m,
    avg(km) AS mean_km, max(km) AS max_km
FROM stands LEFT JOIN assigned USING (zone_id)
GROUP BY zone_id
