-- Per record that has any key: what identifies it, and whether it describes a film.
-- uses: record_cells
SELECT pos, file_id, element_no,
       bool_or(key_name IN ('Director', 'Directed by'))
           AND NOT bool_or(key_name = 'No. of episodes') AS is_directed,
       is_directed AND bool_or(key_name = 'imdb_link') AS is_film,
       max(cell_string) FILTER (key_name = 'url') AS url,
       max(cell_string) FILTER (key_name = 'title') AS title,
       max(cell_string) FILTER (key_name = 'imdb_link') AS link,
       nullif(regexp_extract(link, 'tt[0-9]{7,}'), '') AS full_id,
       left(full_id, 9) AS imdb_id
FROM record_cells
GROUP BY pos, file_id, element_no
