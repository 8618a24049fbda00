-- uses: build_movies, clean_catalog
SELECT movie_id, count(*) AS rating_rows, count(DISTINCT user_id) AS raters,
       EXISTS (FROM clean_catalog WHERE id = movie_id) AS in_catalog
FROM ratings ANTI JOIN build_movies ON kaggle_id = movie_id
WHERE movie_id IS NOT NULL
GROUP BY movie_id
