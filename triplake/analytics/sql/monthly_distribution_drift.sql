WITH numbers AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS month,
        COLUMNS('_amount|itude|_count')::DOUBLE + 0
    FROM lake_trips WHERE pickup_datetime IS NOT NULL
), counted AS (
    SELECT (month + to_months(ahead))::DATE AS month_start, column_name, value,
        sum(1 - ahead) AS now, sum(ahead) AS before
    FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE month) INTO NAME column_name VALUE value),
        (VALUES (0), (1)) AS months(ahead)
    WHERE isfinite(value)
    GROUP BY ALL
), gaps AS (
    SELECT *, sum(now) OVER both_months AS month_values,
        sum(before) OVER both_months AS previous_values,
        abs(sum(now) OVER so_far * previous_values - sum(before) OVER so_far * month_values) AS gap
    FROM counted
    WINDOW both_months AS (PARTITION BY month_start, column_name),
        so_far AS (PARTITION BY month_start, column_name ORDER BY value)
)
SELECT month_start, column_name, month_values::BIGINT AS month_values,
    previous_values::BIGINT AS previous_values, gap / (month_values * previous_values) AS drift,
    value AS at_value
FROM gaps WHERE month_values > 0 AND previous_values > 0
QUALIFY row_number() OVER (PARTITION BY month_start, column_name ORDER BY gap DESC, value) = 1
