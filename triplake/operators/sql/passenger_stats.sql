-- The aggregates of the passenger summary.
avg(passenger_count) AS average_value, max(passenger_count) AS max_value,
min(passenger_count) AS min_value
