SELECT movie_id, rating, count(user_id) AS rating_count
FROM ratings
WHERE movie_id IS NOT NULL AND NOT isnan(rating)
GROUP BY movie_id, rating
