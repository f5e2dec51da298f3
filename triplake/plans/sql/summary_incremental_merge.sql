WITH both_sources AS (
    SELECT pickup_datetime, passenger_count, false AS is_new FROM lake_trips
    UNION ALL
    SELECT pickup_datetime, passenger_count, true FROM ({{valid_messages}})
    WHERE {{in_standard_period}}
)
SELECT pickup_datetime::DATE AS date, {{passenger_stats}}, count(*) AS trips,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'untouched' END AS change
FROM both_sources
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
