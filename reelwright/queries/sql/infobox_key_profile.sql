-- uses: page_cells, film_records
SELECT key_name, count(*) AS records, count(is_first) AS in_films,
       count(*) FILTER (kind = 'VARCHAR') AS string_values,
       count(*) FILTER (kind = 'ARRAY') AS list_values,
       count(*) FILTER (kind = 'NULL') AS null_values,
       records - string_values - list_values - null_values AS other_values
FROM page_cells LEFT JOIN film_records USING (pos)
GROUP BY key_name
