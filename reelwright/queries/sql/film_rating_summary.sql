-- uses: build_movies, valid_ratings
WITH figures AS (
    SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating,
           median(rating) AS median_rating, stddev_samp(rating) AS std_rating
    FROM valid_ratings
    GROUP BY movie_id
)
SELECT kaggle_id, imdb_id, title, vote_average, coalesce(n, 0) AS rating_count,
       coalesce(users, 0) AS raters, mean_rating, median_rating, std_rating
FROM build_movies LEFT JOIN figures ON movie_id = kaggle_id
