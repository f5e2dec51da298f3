SELECT year(pickup_datetime)::INT AS year,
    CASE WHEN km >= 20 THEN 20 WHEN km >= 10 THEN 10 WHEN km >= 5 THEN 5 WHEN km >= 2 THEN 2
        WHEN km >= 1 THEN 1 ELSE 0 END AS band_km,
    count(*) AS trips, avg(km) AS average_km, avg(fare_amount) AS average_fare,
    stddev_samp(fare_amount) AS fare_stddev, sum(fare_amount) / nullif(sum(km), 0) AS fare_per_km
FROM ({{city_trips}})
WHERE pickup_datetime IS NOT NULL AND fare_amount BETWEEN 1 AND 250
GROUP BY 1, 2
