-- The ratings that name a user and a film and lie on the scale.
-- uses: dated_ratings
SELECT * FROM dated_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
