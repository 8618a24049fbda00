-- uses: first_film_cells, money_cells
SELECT field, form, count(c.pos) AS value_count,
       count(*) FILTER (CASE form
           WHEN 'word' THEN has_word
           WHEN 'grouped' THEN has_grouped
           WHEN 'strict' THEN regexp_full_match(flat_text, '(?i)\d*[\s\pZ\x0B\x85]*minutes')
           ELSE regexp_matches(flat_text, '(?i)^\d*[\s\pZ\x0B\x85]*m') END) AS match_count
FROM (VALUES ('Box office', 'word'), ('Box office', 'grouped'), ('Budget', 'word'),
             ('Budget', 'grouped'), ('Running time', 'strict'), ('Running time', 'loose')
     ) forms(field, form)
LEFT JOIN first_film_cells c USING (field)
LEFT JOIN money_cells m ON m.pos = c.pos AND m.key_name = c.field
GROUP BY field, form
