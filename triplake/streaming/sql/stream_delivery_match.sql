SELECT record.key, record.pickup_datetime, topic_offset,
    (epoch_us(sent_at) - epoch_us(record.pickup_datetime)) / 1e6 AS delay_seconds
FROM ({{parsed_records}}) AS record LEFT JOIN ({{valid_messages}}) AS message
    ON record.key = message.key
    AND sent_at BETWEEN record.pickup_datetime AND record.pickup_datetime + INTERVAL 24 HOUR
WHERE record.key NOT IN ('', '0') AND record.pickup_datetime IS NOT NULL
