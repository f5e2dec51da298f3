SELECT {{lake_columns}}
FROM lake_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2015-06-01'
    AND {{starts_in_city}}
