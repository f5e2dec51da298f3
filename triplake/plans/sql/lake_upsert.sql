WITH target AS (
    SELECT {{lake_columns}} FROM lake_trips WHERE pickup_datetime IS NOT NULL
), changes AS (
    SELECT {{lake_columns}}
    FROM ({{valid_messages}})
    WHERE key NOT IN ('', '0')
    QUALIFY topic_offset = max(topic_offset) OVER (PARTITION BY key)
)
SELECT *, 'kept' AS action FROM target ANTI JOIN changes USING (key)
UNION ALL
SELECT *, if(key IN (SELECT key FROM target), 'updated', 'inserted') FROM changes
