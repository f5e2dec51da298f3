SELECT key, utc_time, stored_time FROM ({{parsed_records}})
