WITH riders AS (
    SELECT * FROM ({{routed_trips}}) WHERE key NOT IN ('', '0') AND passenger_count BETWEEN 1 AND 3
), tested AS (
    SELECT pickup_datetime::DATE AS date, EXISTS (
        SELECT 1 FROM riders AS b
        WHERE a.from_x = b.from_x AND a.from_y = b.from_y AND a.to_x = b.to_x AND a.to_y = b.to_y
            AND a.key <> b.key AND a.passenger_count + b.passenger_count <= 4
            AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 300000000
    ) AS has_partner
    FROM riders AS a
)
SELECT date, count(*) AS candidates, count(*) FILTER (has_partner) AS shareable,
    shareable / candidates AS share
FROM tested
GROUP BY date
