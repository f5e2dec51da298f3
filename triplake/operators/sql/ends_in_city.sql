dropoff_longitude BETWEEN -74 AND -73 AND dropoff_latitude BETWEEN 40.5 AND 41
