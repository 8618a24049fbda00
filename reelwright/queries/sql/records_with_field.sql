-- uses: page_cells, record_traits
SELECT pos, url, cell_text AS field_value
FROM page_cells JOIN record_traits USING (pos)
WHERE key_name = 'Arabic' AND kind <> 'NULL'
