-- uses: record_traits, money_cells
WITH winners AS (
    SELECT imdb_id, pos, file_id, element_no, url, title
    FROM record_traits
    WHERE is_film AND imdb_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY pos NULLS LAST, file_id, element_no) = 1
)
SELECT w.*,
       max(dollars) FILTER (key_name = 'Box office') AS box_office,
       max(dollars) FILTER (key_name = 'Budget') AS budget
FROM winners w
LEFT JOIN money_cells m ON m.pos IS NOT DISTINCT FROM w.pos
      AND m.file_id IS NOT DISTINCT FROM w.file_id AND m.element_no IS NOT DISTINCT FROM w.element_no
GROUP BY ALL
