SELECT pickup_datetime::DATE AS date, {{passenger_stats}}, count(*) AS trips
FROM ({{valid_messages}})
WHERE {{in_standard_period}}
GROUP BY ALL
