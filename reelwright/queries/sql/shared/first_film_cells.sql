-- The filled standard cells of each film's first page.
-- uses: standard_cells, film_records
SELECT c.*, f.imdb_id
FROM standard_cells c JOIN film_records f USING (pos)
WHERE f.is_first AND c.kind <> 'NULL'
