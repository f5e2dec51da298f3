SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(15 * back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    floor(10 * pickup_longitude)::INT AS cell_x, floor(10 * pickup_latitude)::INT AS cell_y,
    count(*) AS trips, coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    max(fare_amount) AS max_fare
FROM ({{live_messages}}), range(4) AS quarters(back)
WHERE {{starts_in_city}}
GROUP BY ALL
