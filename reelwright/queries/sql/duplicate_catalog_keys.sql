-- uses: clean_catalog
WITH contents AS (
    SELECT pos, id::VARCHAR AS id_text, imdb_id, row(*COLUMNS(* EXCLUDE (pos))) AS content
    FROM clean_catalog
)
SELECT key_column, key_value, count(*) AS row_count, count(DISTINCT other_key) AS other_keys,
       count(DISTINCT content) AS versions, min(pos) AS first_pos
FROM (
    SELECT 'id' AS key_column, id_text AS key_value, imdb_id AS other_key, content, pos FROM contents
    UNION ALL SELECT 'imdb_id', imdb_id, id_text, content, pos FROM contents
)
WHERE key_value IS NOT NULL
GROUP BY key_column, key_value
HAVING count(*) > 1
