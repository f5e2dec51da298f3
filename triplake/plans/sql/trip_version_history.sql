WITH compared AS (
    SELECT *, (fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
            passenger_count, pickup_datetime) AS trip,
        row_number() OVER in_order AS place, count(*) OVER (PARTITION BY key) AS sent
    FROM ({{valid_messages}}) WHERE key NOT IN ('', '0')
    WINDOW in_order AS (PARTITION BY key ORDER BY topic_offset)
    QUALIFY trip IS DISTINCT FROM lag(trip) OVER in_order
)
SELECT key, row_number() OVER in_order::INT AS version, topic_offset AS from_offset,
    lead(topic_offset) OVER in_order AS to_offset, sent_at AS valid_from,
    lead(sent_at) OVER in_order AS valid_to,
    coalesce(lead(place) OVER in_order, sent + 1) - place AS messages,
    fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    passenger_count, pickup_datetime
FROM compared
WINDOW in_order AS (PARTITION BY key ORDER BY topic_offset)
