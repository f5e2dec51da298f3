-- Every date from well before the standard period to its end.
SELECT date, count(pickup_datetime) AS trips, count(passenger_count) AS known,
    sum(passenger_count) AS passengers
FROM (SELECT DATE '2015-06-01' - back::INT AS date FROM range(1200) AS days(back))
LEFT JOIN lake_trips ON date = pickup_datetime::DATE
GROUP BY date
