-- The columns of a delivered trip, with zero for null and NaN.
coalesce(key, '0') AS key,
if(NOT isnan(fare_amount), fare_amount, 0) AS fare_amount,
coalesce(pickup_text, '0') AS pickup_datetime,
if(NOT isnan(pickup_longitude), pickup_longitude, 0) AS pickup_longitude,
if(NOT isnan(pickup_latitude), pickup_latitude, 0) AS pickup_latitude,
if(NOT isnan(dropoff_longitude), dropoff_longitude, 0) AS dropoff_longitude,
if(NOT isnan(dropoff_latitude), dropoff_latitude, 0) AS dropoff_latitude,
coalesce(passenger_count, 0) AS passenger_count
