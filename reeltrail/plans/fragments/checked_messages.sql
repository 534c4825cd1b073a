-- Each message with its JSON object, if it holds one, and the reason why it cannot land.
SELECT *,
    CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'no_payload'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN object IS NULL THEN 'not_object'
        WHEN topic = 'activity' AND NOT list_has_all(json_keys(object), ${activity_columns})
            THEN 'missing_key'
        WHEN topic = 'interaction' AND NOT list_bool_and(list_transform(
            ['user_id', 'rating', 'review', 'liked'],
            lambda key: coalesce(json_type(object, key), 'NULL') = 'NULL'
                OR json_type(object, key) IN ('BIGINT', 'UBIGINT') AND CASE key
                    WHEN 'user_id' THEN try_cast(object ->> key AS BIGINT)
                    ELSE try_cast(object ->> key AS INT)
                END IS NOT NULL))
            THEN 'bad_integer'
    END AS reason
FROM (
    SELECT *, try(decode(payload)) AS text,
        CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
    FROM (${messages})
)
