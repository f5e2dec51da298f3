SELECT topic_offset,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN body IS NULL THEN 'not_object'
        WHEN pickup_text IS NULL THEN 'missing_time'
        WHEN stored_time IS NULL THEN 'bad_time'
        ELSE 'missing_place' END AS reason,
    payload
FROM ({{decoded_messages}})
WHERE NOT is_valid
