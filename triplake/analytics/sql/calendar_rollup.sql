WITH named AS (
    SELECT key, fare_amount, passenger_count, strftime(pickup_datetime, '%Y') AS year,
        strftime(pickup_datetime, '%Y-%m') AS month, strftime(pickup_datetime, '%Y-%m-%d') AS day
    FROM lake_trips
    WHERE pickup_datetime IS NOT NULL
)
SELECT CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
        WHEN year IS NOT NULL THEN 'year' ELSE 'all' END AS grain,
    coalesce(day, month, year, 'all') AS period, count(*) AS trips,
    count(DISTINCT key) FILTER (key NOT IN ('', '0')) AS distinct_keys, {{passenger_stats}},
    coalesce(sum(fare_amount) FILTER (isfinite(fare_amount)), 0) AS fare_total
FROM named
GROUP BY ROLLUP (year, month, day)
