SELECT date_trunc('month', pickup_datetime)::DATE AS month_start, count(*) AS trips,
    count(*) FILTER (in_dates AND in_box) AS dates_and_box,
    count(*) FILTER (in_dates AND NOT in_box) AS dates_only,
    count(*) FILTER (NOT in_dates AND in_box) AS box_only,
    count(*) FILTER (NOT in_dates AND NOT in_box) AS neither,
    count(*) FILTER (NOT in_dates AND wall_clock::DATE = DATE '2015-06-01') AS cut_on_end_date
FROM (
    SELECT *, {{in_standard_period}} AS in_dates, {{starts_in_city}} AS in_box
    FROM ({{valid_messages}})
)
GROUP BY ALL
