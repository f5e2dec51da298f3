pickup_longitude BETWEEN longitude_min AND longitude_max
AND pickup_latitude BETWEEN latitude_min AND latitude_max
AND NOT isnan(longitude_max) AND NOT isnan(latitude_max)
