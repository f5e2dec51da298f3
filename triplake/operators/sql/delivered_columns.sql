-- The columns of a delivered trip.
key, fare_amount, pickup_text AS pickup_datetime, pickup_longitude, pickup_latitude,
dropoff_longitude, dropoff_latitude, passenger_count
