WITH rings AS (
    SELECT zone_id, outline, unnest(generate_series(1, len(outline))) AS corner
    FROM service_zones
    WHERE len(outline) >= 3 AND list_bool_and(
        [coalesce(isfinite(point.longitude + point.latitude), false) FOR point IN outline])
), edges AS (
    SELECT zone_id, outline[corner].longitude AS x1, outline[corner].latitude AS y1,
        outline[corner % len(outline) + 1].longitude AS x2,
        outline[corner % len(outline) + 1].latitude AS y2
    FROM rings
), points AS (
    SELECT row_number() OVER () AS trip, pickup_longitude, pickup_latitude, passenger_count
    FROM lake_trips WHERE isfinite(pickup_longitude) AND isfinite(pickup_latitude)
), inside AS (
    SELECT zone_id, trip, pickup_longitude, pickup_latitude, passenger_count
    FROM points JOIN edges
        ON pickup_latitude >= least(y1, y2) AND pickup_latitude < greatest(y1, y2)
    WHERE pickup_longitude < x1 + (x2 - x1) * (pickup_latitude - y1) / (y2 - y1)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT zone_id, count(trip) AS pickups,
    count(trip) FILTER (({{starts_in_box}}) IS NOT true) AS outside_box,
    avg(passenger_count) AS average_passengers
FROM service_zones LEFT JOIN inside USING (zone_id)
GROUP BY zone_id
