SELECT date_trunc('month', sent_at)::DATE AS month_start, entry.key AS field,
    CASE entry.type WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'string' ELSE lower(entry.type)
    END AS json_type,
    count(*) AS messages, min(topic_offset) AS first_offset
FROM ({{decoded_messages}}), json_each(body) AS entry
GROUP BY ALL
