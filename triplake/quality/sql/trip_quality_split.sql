SELECT {{stored_columns}}, concat_ws(',',
    if(pickup_datetime IS NOT NULL, NULL, 'time'),
    if(abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90
        AND pickup_longitude <> 0 AND pickup_latitude <> 0, NULL, 'pickup'),
    if(abs(dropoff_longitude) <= 180 AND abs(dropoff_latitude) <= 90
        AND dropoff_longitude <> 0 AND dropoff_latitude <> 0, NULL, 'dropoff'),
    if(fare_amount BETWEEN 1 AND 250, NULL, 'fare'),
    if(passenger_count BETWEEN 1 AND 6, NULL, 'passengers')) AS broken
FROM lake_trips
WHERE broken <> ''
