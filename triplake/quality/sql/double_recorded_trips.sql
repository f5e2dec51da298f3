WITH RECURSIVE rides AS (
    SELECT *, epoch_us(pickup_datetime) AS micros, floor(micros / 5e6) AS slot
    FROM ({{city_trips}}) WHERE key NOT IN ('', '0')
), links AS (
    SELECT DISTINCT a.key, b.key AS other
    FROM rides AS a
    JOIN (SELECT *, unnest([slot - 1, slot, slot + 1]) AS near FROM rides) AS b ON a.slot = b.near
    WHERE a.key <> b.key AND abs(a.micros - b.micros) <= 5000000
        AND 2 * 6371 * asin(sqrt(sin(radians(b.pickup_latitude - a.pickup_latitude) / 2) ** 2
            + cos(radians(a.pickup_latitude)) * cos(radians(b.pickup_latitude))
                * sin(radians(b.pickup_longitude - a.pickup_longitude) / 2) ** 2)) <= 0.025
        AND 2 * 6371 * asin(sqrt(sin(radians(b.dropoff_latitude - a.dropoff_latitude) / 2) ** 2
            + cos(radians(a.dropoff_latitude)) * cos(radians(b.dropoff_latitude))
                * sin(radians(b.dropoff_longitude - a.dropoff_longitude) / 2) ** 2)) <= 0.025
), reached AS (
    SELECT key, other FROM links
    UNION
    SELECT reached.key, links.other FROM reached JOIN links ON reached.other = links.key
)
SELECT key, min(other) AS group_key, count(*) AS group_size FROM reached GROUP BY key
