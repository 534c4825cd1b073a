WITH bytes AS (
    SELECT doc_id, unnest(range(length(digits) // 2)) AS place,
        unnest(list_transform(range(length(digits) // 2), lambda at_byte:
            encode(digits)[2 * at_byte + 1 : 2 * at_byte + 100])) AS ahead
    FROM (SELECT doc_id, hex(encode(text)) AS digits FROM documents)
),
windows AS (
    SELECT doc_id, place, decode(ahead[1:2]) AS byte,
        octet_length(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeated
    FROM bytes
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM windows
),
runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
