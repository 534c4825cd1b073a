-- The UTC instant that the column "timestamp" names, or null if it is unreadable.
CASE WHEN regexp_full_match(
        timestamp,
        ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
        || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)? *')
    AND NOT starts_with(trim(timestamp), '0000')
THEN try_cast(regexp_extract(timestamp, '[\d-]{10}([T ][\d:]{8}(\.\d{1,6})?)?') AS TIMESTAMP)
    - to_minutes(coalesce(
        60 * try_cast(regexp_extract(timestamp, '([+-]\d\d):\d\d *$', 1) AS INT)
            + try_cast(regexp_replace(timestamp, '.*([+-])\d\d:(\d\d) *$', '\1\2') AS INT),
        0))
END
