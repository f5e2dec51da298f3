SELECT key, pickup_text, wall_clock, offset_minutes, stored_time, stored_time::DATE AS date,
    wall_clock::DATE <> stored_time::DATE AS date_differs
FROM ({{parsed_records}})
