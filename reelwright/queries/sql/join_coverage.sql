-- uses: film_records, clean_catalog, build_movies
WITH counts AS (
    SELECT imdb_id,
           (SELECT count(*) FROM film_records t WHERE t.imdb_id = ids.imdb_id) AS infobox_records,
           (SELECT count(*) FROM film_catalog t WHERE t.imdb_id = ids.imdb_id) AS catalog_rows,
           (SELECT count(*) FROM clean_catalog t WHERE t.imdb_id = ids.imdb_id) AS clean_rows,
           (SELECT count(*) FROM build_movies t WHERE t.imdb_id = ids.imdb_id) AS movie_rows
    FROM (SELECT imdb_id FROM film_records UNION SELECT imdb_id FROM film_catalog) ids
    WHERE imdb_id IS NOT NULL
)
SELECT *, CASE WHEN movie_rows > 0 THEN 'loaded'
               WHEN infobox_records = 0 THEN 'no_infobox'
               WHEN catalog_rows = 0 THEN 'not_in_catalog'
               WHEN clean_rows = 0 THEN 'removed_from_catalog'
               ELSE 'bad_match' END AS outcome
FROM counts
