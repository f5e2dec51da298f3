SELECT {{delivered_columns}}
FROM (
    SELECT *, strftime(pickup_datetime, '%Y-%m-%dT%H:%M:%S.%gZ') AS pickup_text
    FROM ({{finite_lake}})
)
WHERE pickup_text IS NOT NULL AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
