SELECT pickup_datetime::DATE AS date, zone_id, zone_name, district, count(*) AS trips,
    {{passenger_stats}}
FROM (
    SELECT *, (SELECT min(zone_id) FROM service_zones WHERE {{starts_in_box}}) AS zone_id
    FROM lake_trips
) LEFT JOIN service_zones USING (zone_id)
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
