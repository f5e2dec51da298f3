SELECT pickup_datetime::DATE AS date, count(*) AS trips,
    count(*) - count(passenger_count) AS missing_counts,
    count(*) FILTER (isnan(fare_amount) IS NOT false) AS missing_fares,
    count(*) FILTER ((isnan(pickup_longitude) OR isnan(pickup_latitude)) IS NOT false)
        AS missing_pickups,
    avg(coalesce(passenger_count, 0)) AS average_filled,
    min(coalesce(passenger_count, 0)) AS min_filled,
    avg(passenger_count) AS average_known, min(passenger_count) AS min_known
FROM ({{parsed_records}})
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
