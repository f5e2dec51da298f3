WITH pickups AS (
    SELECT *, floor(100 * pickup_longitude)::INT AS cell_x,
        floor(100 * pickup_latitude)::INT AS cell_y, epoch_us(pickup_datetime) AS micros
    FROM lake_trips
    WHERE pickup_datetime IS NOT NULL AND {{starts_in_city}}
)
SELECT key, pickup_datetime, cell_x, cell_y, count(*) OVER last_hour AS recent_trips,
    coalesce(sum(passenger_count) OVER last_hour, 0)::BIGINT AS recent_passengers,
    (micros - max(micros) OVER earlier) / 1e6 AS idle_seconds
FROM pickups
WINDOW last_hour AS (PARTITION BY cell_x, cell_y ORDER BY micros
        RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
    earlier AS (PARTITION BY cell_x, cell_y ORDER BY micros
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
