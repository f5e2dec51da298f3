WITH marked AS (
    SELECT *, coalesce(key, '') IN ('', '0')
        OR row_number() OVER (PARTITION BY {{stored_columns}}) = 1 AS is_first
    FROM lake_trips
    WHERE pickup_datetime IS NOT NULL
)
SELECT pickup_datetime::DATE AS date, count(*) AS stored_rows, count(*) FILTER (is_first) AS trips,
    avg(passenger_count) AS average_stored, avg(passenger_count) FILTER (is_first) AS average_once
FROM marked
GROUP BY ALL
