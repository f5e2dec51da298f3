SELECT pickup_datetime::DATE AS date, {{passenger_stats}}
FROM lake_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
