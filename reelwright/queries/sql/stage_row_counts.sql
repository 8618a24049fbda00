-- uses: film_records, clean_catalog, matched_films, build_movies
SELECT 'infoboxes_raw' AS stage, count(*) AS row_count FROM infoboxes
UNION ALL SELECT 'infoboxes_films', count(*) FROM film_records
UNION ALL SELECT 'infoboxes_deduplicated', count(*) FROM film_records WHERE is_first
UNION ALL SELECT 'catalog_raw', count(*) FROM film_catalog
UNION ALL SELECT 'catalog_not_adult', count(*) FROM film_catalog WHERE adult = 'False'
UNION ALL SELECT 'catalog_clean', count(*) FROM clean_catalog
UNION ALL SELECT 'matched', count(*) FROM matched_films
UNION ALL SELECT 'movies', count(*) FROM build_movies
