WITH pickups AS (
    SELECT floor(100 * pickup_longitude)::INT AS cell_x,
        floor(100 * pickup_latitude)::INT AS cell_y, pickup_datetime, passenger_count
    FROM ({{live_messages}})
    WHERE {{starts_in_city}}
), gaps AS (
    SELECT *, pickup_datetime - INTERVAL 15 MINUTE > lag(pickup_datetime)
        OVER (PARTITION BY cell_x, cell_y ORDER BY pickup_datetime) AS begins
    FROM pickups
), numbered AS (
    SELECT *, count(*) FILTER (begins)
        OVER (PARTITION BY cell_x, cell_y ORDER BY pickup_datetime) AS spell
    FROM gaps
)
SELECT cell_x, cell_y, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    count(*) AS trips, coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM numbered
GROUP BY cell_x, cell_y, spell
