SELECT sent_at::DATE AS sent_date, count(*) AS messages,
    count(*) FILTER (delay IS NULL) AS invalid,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 86400) AS on_time,
    count(*) FILTER (delay > 86400) AS late,
    count(DISTINCT pickup_datetime::DATE) FILTER (delay > 86400) AS stale_dates,
    max(delay) AS max_delay_seconds
FROM (SELECT *, if(is_valid, delay_seconds, NULL) AS delay FROM ({{decoded_messages}}))
GROUP BY ALL
