SELECT * FROM trip_messages
