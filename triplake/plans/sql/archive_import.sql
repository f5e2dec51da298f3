WITH offered AS (
    SELECT {{lake_columns}}, true AS stored FROM lake_trips
    UNION ALL
    SELECT {{lake_columns}}, false
    FROM (
        WITH archive_trips AS (FROM main.archive_trips UNION ALL BY NAME FROM archive_overlap)
        {{archive_to_millis}}
    )
)
SELECT * EXCLUDE (stored) FROM offered WHERE pickup_datetime IS NOT NULL
QUALIFY stored OR 1 = row_number() OVER (
    PARTITION BY if(key NOT IN ('', '0'), key, NULL),
        if(key NOT IN ('', '0'), NULL, (fare_amount, pickup_longitude, pickup_latitude,
            dropoff_longitude, dropoff_latitude, passenger_count, pickup_datetime))
    ORDER BY stored DESC, pickup_datetime, key NULLS FIRST, fare_amount NULLS FIRST,
        pickup_longitude NULLS FIRST, pickup_latitude NULLS FIRST, dropoff_longitude NULLS FIRST,
        dropoff_latitude NULLS FIRST, passenger_count NULLS FIRST
)
