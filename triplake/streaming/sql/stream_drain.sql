SELECT {{lake_columns}} FROM ({{valid_messages}})
