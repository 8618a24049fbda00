-- uses: build_movies
SELECT delivered_on, kaggle_id IS NOT NULL AS known_film, original_language,
       count(*) AS rating_count, avg(rating) AS mean_rating
FROM ratings
LEFT JOIN (SELECT kaggle_id, min(original_language) AS original_language FROM build_movies GROUP BY ALL)
       ON kaggle_id = movie_id
WHERE user_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
GROUP BY ALL
