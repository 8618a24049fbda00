-- uses: first_film_cells
WITH cells AS (
    SELECT imdb_id, field AS credit_role,
           if(kind = 'ARRAY', json_extract(cell, '$[*]'), [cell]) AS listed
    FROM first_film_cells
    WHERE imdb_id IS NOT NULL AND field IN (
        'Director', 'Producer(s)', 'Writer(s)', 'Starring', 'Composer(s)', 'Cinematography', 'Editor(s)')
)
SELECT imdb_id, credit_role, trim(entry ->> '$', ' ') AS person, min(place)::INTEGER AS billing
FROM (SELECT *, generate_subscripts(listed, 1) AS place, unnest(listed) AS entry FROM cells)
WHERE json_type(entry) = 'VARCHAR' AND person <> ''
GROUP BY ALL
