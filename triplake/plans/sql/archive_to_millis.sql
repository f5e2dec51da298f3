SELECT * EXCLUDE (pickup_nanos),
    make_timestamp((pickup_nanos // 1000000 - (pickup_nanos % 1000000 < 0)::INT) * 1000)
        AS pickup_datetime
FROM archive_trips
