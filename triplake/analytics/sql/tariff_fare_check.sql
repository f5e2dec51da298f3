WITH usable AS (
    SELECT * FROM fare_tariffs WHERE valid_from IS NOT NULL AND isfinite(base_fare + per_km)
), priced AS (
    SELECT tariff_id, fare_amount, base_fare + per_km * km AS expected
    FROM ({{city_trips}}) ASOF JOIN (
        SELECT * FROM usable QUALIFY tariff_id = max(tariff_id) OVER (PARTITION BY valid_from)
    ) ON pickup_datetime >= valid_from
    WHERE pickup_datetime IS NOT NULL AND fare_amount > 0 AND isfinite(fare_amount)
)
SELECT tariff_id, count(expected) AS trips, coalesce(sum(fare_amount), 0) AS charged_total,
    coalesce(sum(expected), 0) AS expected_total,
    count(*) FILTER (fare_amount > 2 * expected) AS overcharged
FROM usable LEFT JOIN priced USING (tariff_id)
GROUP BY ALL
