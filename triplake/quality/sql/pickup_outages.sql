WITH neighbours AS (
    SELECT pickup_datetime AS gap_start,
        lead(pickup_datetime) OVER (ORDER BY pickup_datetime) AS gap_end
    FROM lake_trips
    WHERE pickup_datetime IS NOT NULL
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    greatest(gap_end::DATE - gap_start::DATE - 1, 0)::INT AS empty_dates
FROM neighbours
WHERE gap_seconds >= 7200
