SELECT {{delivered_columns}} FROM ({{csv_trips}}) ORDER BY file_name, line_no LIMIT 3000
