WITH filters AS (
    SELECT *, CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN 'date'
        WHEN longitude_min + longitude_max + latitude_min + latitude_max IS NOT NULL THEN 'box'
        ELSE 'all' END AS mode
    FROM ingest_filters
)
SELECT filter_id, mode, count(topic_offset) AS accepted,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM filters LEFT JOIN ({{valid_messages}}) ON CASE mode
    WHEN 'date' THEN wall_clock BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP
    WHEN 'box' THEN {{starts_in_box}}
    ELSE true END
GROUP BY ALL
