SELECT * EXCLUDE (folder, file_name) FROM lake_trips WHERE pickup_datetime IS NOT NULL
