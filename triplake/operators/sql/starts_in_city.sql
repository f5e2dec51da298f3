pickup_longitude BETWEEN -74 AND -73 AND pickup_latitude BETWEEN 40.5 AND 41
