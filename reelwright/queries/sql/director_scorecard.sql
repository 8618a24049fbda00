-- uses: film_credits, build_movies, valid_ratings
WITH directed AS (
    SELECT person AS director, imdb_id, kaggle_id, revenue
    FROM film_credits JOIN build_movies USING (imdb_id)
    WHERE credit_role = 'Director'
), takings AS (
    SELECT director, count(*) AS films, sum(best) AS total_revenue
    FROM (SELECT director, max(revenue) AS best FROM directed GROUP BY director, imdb_id)
    GROUP BY director
)
SELECT takings.*, count(rating) AS rating_count, avg(rating) AS mean_rating
FROM takings
JOIN (SELECT DISTINCT director, kaggle_id FROM directed) USING (director)
LEFT JOIN valid_ratings ON movie_id = kaggle_id
GROUP BY ALL
