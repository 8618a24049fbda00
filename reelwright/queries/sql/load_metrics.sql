-- uses: build_movies
SELECT 'movies' AS table_name, 'replace' AS action, count(*) AS rows_loaded FROM build_movies
UNION ALL
SELECT 'ratings', 'append', count(*) FROM ratings
