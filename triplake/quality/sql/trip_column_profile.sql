WITH numbers AS (
    SELECT column_name, if(isnan(value), NULL, value) AS number,
        if(isfinite(value), value, NULL) AS finite
    FROM (SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count) FROM lake_trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (fare_amount, pickup_longitude,
        pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count))
)
SELECT column_name, count(*) AS total_rows, count(*) - count(number) AS missing,
    count(*) FILTER (number = 0) AS zeros, count(DISTINCT number) AS distinct_values,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM numbers GROUP BY ALL
UNION ALL
SELECT 'key', count(*), count(*) - count(key), count(*) FILTER (key = '0'), count(DISTINCT key),
    NULL, NULL, NULL
FROM lake_trips
UNION ALL
SELECT 'pickup_datetime', count(*), count(*) - count(pickup_datetime), 0,
    count(DISTINCT pickup_datetime), NULL, NULL, NULL
FROM lake_trips
