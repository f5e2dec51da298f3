SELECT key, pickup_text AS pickup_datetime, utc_time FROM ({{parsed_records}})
