-- Columns that read the text in pickup_text; null where it is unreadable.
CASE WHEN regexp_full_match(
        pickup_text,
        ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
        || '( UTC|Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))? *')
    THEN try_cast(regexp_extract(trim(pickup_text), '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
END AS wall_clock,
regexp_extract(pickup_text, '([+-])(\d\d):(\d\d) *$', ['sign', 'hours', 'minutes']) AS zone,
CASE WHEN wall_clock IS NOT NULL THEN coalesce(
    try_cast(zone['sign'] || zone['hours'] AS INT) * 60
        + try_cast(zone['sign'] || zone['minutes'] AS INT), 0)
END AS offset_minutes,
wall_clock - to_minutes(offset_minutes) AS utc_time,
date_trunc('millisecond', utc_time) AS stored_time
