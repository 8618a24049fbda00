-- uses: first_film_cells, money_cells
SELECT field, flat_text, count(*) AS records, min(pos) AS first_pos
FROM first_film_cells LEFT JOIN money_cells USING (pos, key_name)
WHERE word || grouped = ''
   OR field = 'Running time' AND NOT regexp_matches(flat_text, '(?i)^\d*[\s\pZ\x0B\x85]*m')
GROUP BY field, flat_text
