-- uses: clean_catalog, catalog_list_entries, valid_ratings
WITH films AS (SELECT pos, id, title FROM clean_catalog QUALIFY pos = min(pos) OVER (PARTITION BY id)),
film_genres AS (
    SELECT DISTINCT pos, entry_name AS genre FROM catalog_list_entries WHERE column_name = 'genres'
)
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY avg(rating) DESC, count(*) DESC, id))::INTEGER
           AS place,
       id, title, count(*) AS rating_count, avg(rating) AS mean_rating
FROM films JOIN film_genres USING (pos) JOIN valid_ratings ON movie_id = id
GROUP BY genre, id, title
HAVING count(*) >= 50
QUALIFY place <= 10
