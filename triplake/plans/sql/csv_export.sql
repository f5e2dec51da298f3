SELECT * REPLACE (nullif(key, '') AS key, nullif(pickup_datetime, '') AS pickup_datetime)
FROM trip_records
