-- The data lines of the deliveries.
WITH quoted AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM trip_csv_lines
), split AS (
    SELECT *, [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN raw] AS cells
    FROM quoted
    WHERE len(raw) = 8 AND array_to_string(raw, ',') = line_text
), typed AS (
    SELECT file_name, line_no, cells[1] AS key, try_cast(cells[2] AS DOUBLE) AS fare_amount,
        cells[3] AS pickup_text,
        try_cast(cells[4] AS DOUBLE) AS pickup_longitude,
        try_cast(cells[5] AS DOUBLE) AS pickup_latitude,
        try_cast(cells[6] AS DOUBLE) AS dropoff_longitude,
        try_cast(cells[7] AS DOUBLE) AS dropoff_latitude,
        try_cast(cells[8] AS BIGINT) AS passenger_count,
        list_count(cells) < 8 AS has_gap
    FROM split
    WHERE coalesce(try_cast(cells[8] AS DOUBLE) % 1, 0) = 0 AND list_bool_and([
        cell IS NULL OR regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        FOR cell IN [cells[2]] || cells[4:8]])
)
SELECT *, {{time_columns}}, stored_time AS pickup_datetime FROM typed
