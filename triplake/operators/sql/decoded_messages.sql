WITH objects AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
        THEN try_cast(payload AS JSON) END AS body
    FROM trip_messages
), fields AS (
    -- The JSON text of a string keeps its quotes, so only numbers survive the casts.
    SELECT *, body ->> 'key' AS key, body ->> 'pickup_datetime' AS pickup_text,
        try_cast((body -> 'fare_amount')::VARCHAR AS DOUBLE) AS fare_amount,
        try_cast((body -> 'pickup_longitude')::VARCHAR AS DOUBLE) AS pickup_longitude,
        try_cast((body -> 'pickup_latitude')::VARCHAR AS DOUBLE) AS pickup_latitude,
        try_cast((body -> 'dropoff_longitude')::VARCHAR AS DOUBLE) AS dropoff_longitude,
        try_cast((body -> 'dropoff_latitude')::VARCHAR AS DOUBLE) AS dropoff_latitude,
        try_cast((body -> 'passenger_count')::VARCHAR AS DOUBLE) AS sent_count,
        CASE WHEN sent_count % 1 = 0 THEN try_cast(sent_count AS BIGINT) END AS passenger_count
    FROM objects
)
SELECT *, {{time_columns}}, stored_time AS pickup_datetime,
    stored_time IS NOT NULL AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
        AS is_valid,
    (epoch_us(sent_at) - epoch_us(stored_time)) / 1e6 AS delay_seconds
FROM fields
