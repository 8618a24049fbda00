-- uses: film_records, first_film_cells
SELECT field, cell::VARCHAR AS json_value, count(*) AS films
FROM (SELECT pos, unnest(['Country', 'Distributor', 'Language']) AS field FROM film_records WHERE is_first)
LEFT JOIN first_film_cells USING (pos, field)
GROUP BY ALL
