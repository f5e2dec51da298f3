SELECT {{lake_columns}} FROM ({{parsed_records}}) WHERE pickup_datetime IS NOT NULL
