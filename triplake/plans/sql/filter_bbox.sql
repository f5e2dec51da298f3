SELECT * FROM trip_records WHERE {{starts_in_city}}
