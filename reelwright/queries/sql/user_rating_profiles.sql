-- uses: valid_ratings
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS films,
       avg(rating) AS mean_rating, avg(film_mean) AS crowd_mean,
       count(DISTINCT rated_on) AS active_days, max(rated_on) AS last_day
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS film_mean FROM valid_ratings)
GROUP BY user_id
