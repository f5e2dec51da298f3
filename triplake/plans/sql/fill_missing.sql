SELECT {{filled_columns}} FROM ({{parsed_records}})
