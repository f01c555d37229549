-- Every ride line with its trimmed fields and the first reason to refuse it, or 'valid'.
WITH split AS (
    SELECT *, [trim(field, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
        FOR field IN string_split(value, ',')] AS f
    FROM ride_lines
)
SELECT *, CASE
    WHEN f = [''] THEN 'blank'
    WHEN len(f) <> 7 THEN 'field_count'
    WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_ride_id'
    WHEN lower(f[2]) NOT IN ('true', 'false') THEN 'bad_is_start'
    WHEN NOT regexp_full_match(f[3], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
            || '(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)')
        OR try_cast(f[3] AS TIMESTAMPTZ) IS NULL THEN 'bad_event_time'
    WHEN NOT list_bool_and([regexp_full_match(c, '(-?[0-9]+([.][0-9]+)?)?') FOR c IN f[4:7]])
        THEN 'bad_coordinate'
    ELSE 'valid' END AS outcome
FROM split
