-- The cells of each page under their standard field. Of several keys, the one listed first wins,
-- and the field's own name comes last.
-- uses: page_cells, alternate_titles
WITH synonyms(field, key_names) AS (VALUES
    ('Composer(s)', ['Theme music composer', 'Music by']),
    ('Country', ['Country of origin']),
    ('Director', ['Directed by']),
    ('Distributor', ['Distributed by']),
    ('Editor(s)', ['Edited by']),
    ('Producer(s)', ['Producer', 'Produced by']),
    ('Production company(s)', ['Productioncompany ', 'Productioncompanies ']),
    ('Release date', ['Released', 'Release Date', 'Original release']),
    ('Running time', ['Length']),
    ('Writer(s)', ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by'])
), renamed AS (
    SELECT c.*, coalesce(s.field, c.key_name) AS field,
           coalesce(list_position(s.key_names, c.key_name), 99) AS place
    FROM page_cells c
    ANTI JOIN alternate_titles a ON a.pos = c.pos AND a.title_key = c.key_name
    LEFT JOIN synonyms s ON list_contains(s.key_names, c.key_name)
)
SELECT * FROM renamed QUALIFY row_number() OVER (PARTITION BY pos, field ORDER BY place) = 1
