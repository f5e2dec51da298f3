WITH ends AS (
    SELECT pickup_datetime, pickup_longitude AS x, pickup_latitude AS y, -1 AS gain
    FROM lake_trips WHERE {{starts_in_city}}
    UNION ALL
    SELECT pickup_datetime, dropoff_longitude, dropoff_latitude, 1
    FROM lake_trips WHERE {{ends_in_city}}
), hours AS (
    SELECT floor(100 * x)::INT AS cell_x, floor(100 * y)::INT AS cell_y,
        hour(pickup_datetime)::INT AS hour, count(*) FILTER (gain < 0) AS pickups,
        count(*) FILTER (gain > 0) AS dropoffs, sum(gain)::BIGINT AS net
    FROM ends WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(net) OVER (PARTITION BY cell_x, cell_y ORDER BY hour))::BIGINT AS running_net
FROM hours
