SELECT {{lake_columns}} FROM ({{valid_messages}}) WHERE {{starts_in_city}}
