WITH routes AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS month_start, from_x, from_y, to_x, to_y,
        count(*) AS trips
    FROM ({{routed_trips}}) WHERE from_x <> to_x OR from_y <> to_y GROUP BY ALL
), ranked AS (
    SELECT month_start, (row_number() OVER (
        PARTITION BY month_start ORDER BY trips DESC, from_x, from_y, to_x, to_y))::INT AS position,
        * EXCLUDE (month_start)
    FROM routes
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM ranked
)
SELECT ranked.*, earlier.position AS previous_position
FROM ranked LEFT JOIN earlier USING (month_start, from_x, from_y, to_x, to_y)
WHERE ranked.position <= 10
