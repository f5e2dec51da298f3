SELECT key, count(*) OVER same_key AS messages, topic_offset AS last_offset, fare_amount,
    passenger_count, pickup_datetime,
    first_value(fare_amount) OVER (same_key ORDER BY topic_offset) AS first_fare,
    first_fare IS DISTINCT FROM fare_amount AS fare_changed
FROM ({{valid_messages}})
WHERE key NOT IN ('', '0')
WINDOW same_key AS (PARTITION BY key)
QUALIFY topic_offset = max(topic_offset) OVER same_key
