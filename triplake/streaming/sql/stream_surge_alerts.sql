WITH history AS (
    SELECT hour(pickup_datetime) AS hour, floor(100 * pickup_longitude)::INT AS cell_x,
        floor(100 * pickup_latitude)::INT AS cell_y, count(*) / 730 AS usual
    FROM lake_trips
    WHERE {{starts_in_city}} AND pickup_datetime::DATE - DATE '2013-06-01' BETWEEN 0 AND 729
    GROUP BY ALL
), live AS (
    SELECT date_trunc('hour', pickup_datetime) AS hour_start, hour(pickup_datetime) AS hour,
        floor(100 * pickup_longitude)::INT AS cell_x, floor(100 * pickup_latitude)::INT AS cell_y,
        count(*) AS trips
    FROM ({{live_messages}})
    WHERE {{starts_in_city}}
    GROUP BY ALL
)
SELECT hour_start, cell_x, cell_y, trips, coalesce(usual, 0) AS baseline
FROM live LEFT JOIN history USING (hour, cell_x, cell_y)
WHERE trips >= 3 AND trips > 4 * baseline
