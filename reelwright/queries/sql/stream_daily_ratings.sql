-- uses: dated_ratings
SELECT rated_on, count(*) AS rating_count, avg(rating) AS mean_rating,
       count(*) FILTER (date_diff('month', rated_on, delivered_on) >= 2) AS late_count
FROM dated_ratings
WHERE rating BETWEEN 0.5 AND 5 AND rated_on IS NOT NULL
GROUP BY rated_on
