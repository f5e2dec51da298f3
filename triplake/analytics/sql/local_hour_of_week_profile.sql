WITH local AS (
    SELECT *, timezone('America/New_York', timezone('UTC', pickup_datetime)) AS clock
    FROM lake_trips
    WHERE pickup_datetime IS NOT NULL
)
SELECT weekday::INT AS weekday, hour::INT AS hour, count(clock) AS trips,
    count(clock) / greatest((SELECT count(*) FROM local), 1) AS share,
    avg(passenger_count) AS average_passengers,
    avg(fare_amount) FILTER (isfinite(fare_amount)) AS average_fare
FROM (FROM range(1, 8) AS weekdays(weekday), range(24) AS hours(hour))
LEFT JOIN local ON weekday = isodow(clock) AND hour = hour(clock)
GROUP BY weekday, hour
