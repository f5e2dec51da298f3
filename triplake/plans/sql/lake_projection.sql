SELECT {{lake_columns}} FROM ({{parsed_records}})
