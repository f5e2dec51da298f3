SELECT date, trips, sum(trips) OVER (by_date ROWS 6 PRECEDING) / 7 AS trips_7d,
    sum(passengers) OVER (by_date ROWS 27 PRECEDING)
        / nullif(sum(known) OVER (by_date ROWS 27 PRECEDING), 0) AS passengers_28d,
    (sum(trips) FILTER (date >= DATE '2013-06-01') OVER by_date)::BIGINT AS running_trips,
    trips / nullif(lag(trips, 364) OVER by_date, 0) AS year_ratio
FROM ({{daily_counts}})
WINDOW by_date AS (ORDER BY date)
QUALIFY date >= DATE '2013-06-01'
