WITH normalised AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = first_value(doc_id) OVER ranked AS kept,
       sha256(bare) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY bare ORDER BY code_points DESC, doc_id)
