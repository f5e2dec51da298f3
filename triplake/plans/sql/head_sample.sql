SELECT * FROM trip_records ORDER BY ALL NULLS FIRST LIMIT 3000
