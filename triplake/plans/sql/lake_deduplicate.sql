WITH merged AS (
    SELECT {{stored_columns}}, count(*) AS copies
    FROM lake_trips WHERE key NOT IN ('', '0') GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY key) > 1 AS conflict FROM merged
UNION ALL
SELECT {{stored_columns}}, 1, false FROM lake_trips WHERE coalesce(key, '') IN ('', '0')
