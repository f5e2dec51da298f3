SELECT {{delivered_columns}}
FROM (
    SELECT * REPLACE (nullif(key, '') AS key),
        replace(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%g UTC'), '.000', '') AS pickup_text
    FROM ({{finite_lake}})
)
