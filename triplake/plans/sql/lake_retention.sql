SELECT if(pickup_datetime < TIMESTAMP '2013-06-01', 'archive', 'lake') AS store,
    date_trunc('month', pickup_datetime)::DATE AS month_start, count(*) AS trips,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM lake_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
