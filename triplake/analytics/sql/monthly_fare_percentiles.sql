SELECT date_trunc('month', pickup_datetime)::DATE AS month_start, count(*) AS trips,
    quantile_cont(fare_amount, 0.25) AS p25, quantile_cont(fare_amount, 0.5) AS p50,
    quantile_cont(fare_amount, 0.75) AS p75, quantile_cont(fare_amount, 0.95) AS p95,
    quantile_cont(fare_amount, 0.99) AS p99
FROM lake_trips
WHERE pickup_datetime IS NOT NULL AND fare_amount > 0 AND isfinite(fare_amount)
GROUP BY ALL
