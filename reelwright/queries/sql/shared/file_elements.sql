-- The elements of the later scrape files; a file that is no JSON array gives one row, numbered 0.
WITH files AS MATERIALIZED (
    SELECT file_id,
           CASE WHEN json_valid(file_text) THEN
               CASE WHEN json_type(file_text) = 'ARRAY' THEN json_extract(file_text, '$[*]') END
           END AS elements
    FROM infobox_files
), elements AS (
    SELECT file_id, generate_subscripts(elements, 1)::INTEGER AS element_no, unnest(elements) AS body
    FROM files
)
SELECT *, if(json_type(body) = 'OBJECT', 'record', 'not_object') AS status FROM elements
UNION ALL
SELECT file_id, 0, NULL, 'bad_file' FROM files WHERE elements IS NULL
