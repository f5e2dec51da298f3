SELECT * REPLACE ({{finite_numbers}}) FROM lake_trips
