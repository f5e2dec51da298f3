WITH trips AS (SELECT {{stored_columns}} FROM ({{valid_messages}}))
SELECT DISTINCT * FROM trips WHERE key NOT IN ('', '0')
UNION ALL
SELECT * FROM trips WHERE coalesce(key, '') IN ('', '0')
