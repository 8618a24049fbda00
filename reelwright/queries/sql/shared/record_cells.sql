-- One row per key of every record. Pages have a pos, records of later files a file_id and element_no.
-- uses: page_objects, file_elements
WITH records AS (
    SELECT pos, NULL::BIGINT AS file_id, NULL::INTEGER AS element_no, body FROM page_objects
    UNION ALL
    SELECT NULL, file_id, element_no, body FROM file_elements WHERE status = 'record'
), cells AS (
    SELECT pos, file_id, element_no,
           unnest(json_keys(body)) AS key_name, unnest(json_extract(body, '$.*')) AS cell
    FROM records
)
SELECT *,
       coalesce(json_type(cell), 'NULL') AS kind,
       cell ->> '$' AS cell_text,
       if(kind = 'VARCHAR', cell_text, NULL) AS cell_string,
       if(kind = 'ARRAY', coalesce(array_to_string(cell ->> '$[*]', ' '), ''), cell_text) AS flat_text
FROM cells
