SELECT * FROM archive_trips
