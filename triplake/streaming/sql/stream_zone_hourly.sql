WITH zoned AS (
    SELECT * FROM ({{live_messages}}) JOIN service_zones ON {{starts_in_box}}
    QUALIFY zone_id = min(zone_id) OVER (PARTITION BY topic_offset)
)
SELECT date_trunc('hour', pickup_datetime) AS hour_start, zone_id, zone_name, count(*) AS trips,
    avg(passenger_count) AS average_passengers,
    coalesce(sum(fare_amount) FILTER (fare_amount > 0), 0) AS fare_total
FROM zoned
GROUP BY ALL
