WITH lines AS (
    SELECT *, CASE WHEN has_gap IS NOT NULL THEN 'data'
        WHEN line_text = '' THEN 'blank'
        WHEN line_text = 'key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,'
            || 'dropoff_longitude,dropoff_latitude,passenger_count' THEN 'header'
        ELSE 'malformed' END AS kind
    FROM trip_csv_lines LEFT JOIN ({{csv_trips}}) USING (file_name, line_no)
)
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (kind = 'header') AS header_lines,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'data') AS data_lines,
    count(*) FILTER (kind = 'malformed') AS malformed_lines,
    count(*) FILTER (has_gap) AS lines_with_gaps,
    count(*) FILTER (kind = 'data' AND wall_clock IS NULL) AS unreadable_times,
    min(line_no) FILTER (kind = 'malformed') AS first_malformed
FROM lines
GROUP BY ALL
