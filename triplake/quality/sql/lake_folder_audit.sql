SELECT folder, count(DISTINCT file_name) AS files, count(*) AS trips,
    count(*) - count(date) AS timeless,
    count(date) FILTER (folder <> concat_ws('/', year(date), month(date), day(date))) AS misfiled,
    count(date) FILTER ((year = year(date) AND month = month(date) AND day = day(date)) IS NOT true)
        AS wrong_parts,
    count(DISTINCT date) AS dates, min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, pickup_datetime::DATE AS date FROM lake_trips)
GROUP BY ALL
