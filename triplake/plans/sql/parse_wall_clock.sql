SELECT key, pickup_text AS pickup_datetime, wall_clock FROM ({{parsed_records}})
