SELECT movie_id,
       count(*) FILTER (rating = 0.5) AS rating_0_5, count(*) FILTER (rating = 1.0) AS rating_1_0,
       count(*) FILTER (rating = 1.5) AS rating_1_5, count(*) FILTER (rating = 2.0) AS rating_2_0,
       count(*) FILTER (rating = 2.5) AS rating_2_5, count(*) FILTER (rating = 3.0) AS rating_3_0,
       count(*) FILTER (rating = 3.5) AS rating_3_5, count(*) FILTER (rating = 4.0) AS rating_4_0,
       count(*) FILTER (rating = 4.5) AS rating_4_5, count(*) FILTER (rating = 5.0) AS rating_5_0
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating * 2 IN (FROM range(1, 11))
GROUP BY movie_id
