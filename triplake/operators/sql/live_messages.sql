SELECT * FROM ({{valid_messages}}) WHERE delay_seconds BETWEEN 0 AND 86400
