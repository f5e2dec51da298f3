SELECT {{delivered_columns}} FROM ({{parsed_records}}) WHERE {{in_standard_period}}
