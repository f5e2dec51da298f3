WITH compared AS (
    SELECT date, trips, median(trips) OVER (
        PARTITION BY isodow(date) ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM ({{daily_counts}})
)
SELECT *, if(trips > baseline, 'high', 'low') AS direction
FROM compared
WHERE date >= DATE '2013-06-01' AND abs(trips - baseline) > baseline / 2
    AND (trips - baseline) ** 2 > 9 * greatest(baseline, 1)
