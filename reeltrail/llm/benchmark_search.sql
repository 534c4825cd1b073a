WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id, false, text FROM benchmark
),
terms AS (
    SELECT doc_id, item_id, is_document, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
        count(*) OVER (PARTITION BY term) AS df, sum(count(*)) OVER () AS all_terms,
        count(DISTINCT doc_id) OVER () AS all_documents
    FROM terms
    WHERE is_document
    GROUP BY doc_id, term
),
scores AS (
    SELECT item_id, doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * all_documents // all_terms)))
    ) AS BIGINT) AS score
    FROM postings JOIN (SELECT DISTINCT item_id, term FROM terms WHERE NOT is_document) USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id,
    CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
