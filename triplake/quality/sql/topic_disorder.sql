WITH trailing_by AS (
    SELECT sent_at,
        (epoch_us(max(sent_at) OVER (ORDER BY topic_offset)) - epoch_us(sent_at)) / 1e6 AS seconds
    FROM trip_messages
)
SELECT date_trunc('month', sent_at)::DATE AS month_start, count(*) AS messages,
    count(*) FILTER (seconds > 0) AS out_of_order, max(seconds) AS max_disorder_seconds
FROM trailing_by
GROUP BY ALL
