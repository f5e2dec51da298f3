SELECT key, pickup_datetime, year, month, day FROM (SELECT {{lake_columns}} FROM lake_trips)
