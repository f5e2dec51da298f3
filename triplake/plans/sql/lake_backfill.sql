WITH delivered AS (
    SELECT * REPLACE (stored_time AS pickup_datetime)
    FROM (SELECT {{filled_columns}}, stored_time FROM ({{parsed_records}}))
)
SELECT {{lake_columns}} FROM lake_trips WHERE strftime(pickup_datetime, '%Y-%m') <> '2014-09'
UNION ALL
SELECT {{lake_columns}} FROM delivered WHERE strftime(pickup_datetime, '%Y-%m') = '2014-09'
