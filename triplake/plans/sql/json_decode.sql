SELECT topic_offset, {{delivered_columns}} FROM ({{decoded_messages}})
