-- The columns of a lake row, with the date parts of its own time.
key, fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
passenger_count, year(pickup_datetime)::INT AS year, month(pickup_datetime)::INT AS month,
day(pickup_datetime)::INT AS day, pickup_datetime
