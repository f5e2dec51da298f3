SELECT date_trunc('month', pickup_datetime)::DATE AS month_start, count(*) AS trips,
    count(*) FILTER (passenger_count = 1) AS party_1,
    count(*) FILTER (passenger_count = 2) AS party_2,
    count(*) FILTER (passenger_count = 3) AS party_3,
    count(*) FILTER (passenger_count = 4) AS party_4,
    count(*) FILTER (passenger_count = 5) AS party_5,
    count(*) FILTER (passenger_count = 6) AS party_6,
    count(*) FILTER (passenger_count IS NULL OR passenger_count = 0) AS party_unknown,
    count(*) FILTER (passenger_count < 0 OR passenger_count > 6) AS party_other,
    party_1 / nullif(trips - party_unknown - party_other, 0) AS solo_share
FROM lake_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY month_start
