-- uses: film_records, merged_infobox_fields, alternate_titles
WITH cells AS (
    SELECT pos, field, field_value FROM merged_infobox_fields
    UNION SELECT pos, 'imdb_id', imdb_id FROM film_records
    UNION SELECT pos, 'alt_titles', 'some' FROM alternate_titles
)
SELECT field, row_count,
       row_count - count(field_value) FILTER (is_first) AS null_count,
       10 * null_count < 9 * row_count AS kept
FROM cells
JOIN (SELECT *, count(*) FILTER (is_first) OVER () AS row_count FROM film_records) USING (pos)
GROUP BY field, row_count
