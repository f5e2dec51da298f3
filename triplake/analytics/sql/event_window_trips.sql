WITH at_venue AS (
    SELECT event_id, passenger_count,
        pickup_datetime >= starts_at AND pickup_datetime < ends_at AS during,
        pickup_datetime + INTERVAL 168 HOUR >= starts_at
            AND pickup_datetime + INTERVAL 168 HOUR < ends_at AS week_before
    FROM city_events LEFT JOIN (FROM service_zones JOIN lake_trips ON {{starts_in_box}})
        USING (zone_id)
)
SELECT event_id, count(*) FILTER (during) AS trips,
    coalesce(sum(passenger_count) FILTER (during), 0)::BIGINT AS passengers,
    count(*) FILTER (week_before) AS trips_week_before,
    trips / nullif(trips_week_before, 0) AS lift
FROM at_venue
GROUP BY event_id
