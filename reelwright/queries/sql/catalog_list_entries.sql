-- uses: clean_catalog
WITH cells AS (
    SELECT pos, id, column_name, regexp_extract_all(cell, $$'name': ('[^']*'|"[^"]*")$$, 1) AS quoted
    FROM (UNPIVOT clean_catalog
          ON genres, production_companies, production_countries, spoken_languages, belongs_to_collection
          INTO NAME column_name VALUE cell)
)
SELECT pos, column_name, generate_subscripts(quoted, 1)::INTEGER AS entry_no, id,
       unnest(quoted)[2:-2] AS entry_name
FROM cells
