-- uses: page_cells
SELECT pos, key_name AS field,
       CASE WHEN kind = 'ARRAY' THEN 'list' WHEN kind IN ('BOOLEAN', 'OBJECT') THEN 'other'
            ELSE 'number' END AS value_type,
       if(kind = 'ARRAY', json_array_length(cell), NULL)::INTEGER AS item_count,
       flat_text
FROM page_cells
WHERE key_name IN ('Box office', 'Budget') AND kind NOT IN ('VARCHAR', 'NULL')
