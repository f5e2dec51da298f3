-- The DOUBLE columns of a trip, with null for every value that is not finite.
if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
if(isfinite(pickup_longitude), pickup_longitude, NULL) AS pickup_longitude,
if(isfinite(pickup_latitude), pickup_latitude, NULL) AS pickup_latitude,
if(isfinite(dropoff_longitude), dropoff_longitude, NULL) AS dropoff_longitude,
if(isfinite(dropoff_latitude), dropoff_latitude, NULL) AS dropoff_latitude
