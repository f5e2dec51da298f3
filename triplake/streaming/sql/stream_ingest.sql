SELECT {{lake_columns}} FROM ({{valid_messages}}) WHERE {{in_standard_period}}
