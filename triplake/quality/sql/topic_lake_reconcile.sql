WITH topic AS (
    SELECT key, count(*) AS messages, list_sort(list(DISTINCT ({{stored_columns}}))) AS sent
    FROM ({{valid_messages}}) GROUP BY key
), lake AS (
    SELECT key, count(*) AS lake_rows, list_sort(list(DISTINCT ({{stored_columns}}))) AS kept
    FROM lake_trips GROUP BY key
)
SELECT key, coalesce(messages, 0) AS messages, coalesce(lake_rows, 0) AS lake_rows,
    CASE WHEN kept IS NULL THEN 'only_topic' WHEN sent IS NULL THEN 'only_lake'
        WHEN sent IS NOT DISTINCT FROM kept THEN 'same' ELSE 'changed' END AS status
FROM topic FULL JOIN lake USING (key)
WHERE key NOT IN ('', '0')
