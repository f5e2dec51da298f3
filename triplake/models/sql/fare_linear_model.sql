WITH rides AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS month_start, km, fare_amount
    FROM ({{city_trips}})
    WHERE pickup_datetime IS NOT NULL AND fare_amount BETWEEN 1 AND 250
), lines AS (
    SELECT month_start, regr_intercept(fare_amount, km) AS base_fare,
        regr_slope(fare_amount, km) AS per_km
    FROM rides GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT km) > 1
), errors AS (
    SELECT month_start, count(*) AS trips, base_fare, per_km,
        sqrt(avg((fare_amount - base_fare - per_km * km) ** 2)) AS rmse
    FROM rides LEFT JOIN lines USING (month_start) GROUP BY ALL
)
SELECT * REPLACE (if(rmse < 0.0001, 0, rmse) AS rmse) FROM errors
