SELECT *, {{time_columns}}, stored_time AS pickup_datetime
FROM (SELECT * RENAME (pickup_datetime AS pickup_text) FROM trip_records)
