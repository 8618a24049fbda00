-- uses: valid_ratings
WITH busy_days AS (
    SELECT movie_id, rated_on, count(*) AS rating_count, avg(rating) AS mean_rating
    FROM valid_ratings
    WHERE rated_on IS NOT NULL
    GROUP BY movie_id, rated_on
    HAVING count(*) >= 20
)
SELECT d.*, count(r.rating) AS prior_count
FROM busy_days d
LEFT JOIN valid_ratings r
       ON r.movie_id = d.movie_id AND r.rated_on BETWEEN d.rated_on - 28 AND d.rated_on - 1
GROUP BY ALL
HAVING 28 * any_value(d.rating_count) > 5 * prior_count
