SELECT key, pickup_datetime, pickup_datetime::DATE AS date FROM lake_trips
