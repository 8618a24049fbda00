-- uses: dated_ratings
SELECT user_id, movie_id, rating, rated_at, date_trunc('month', rated_on)::DATE AS rated_month
FROM dated_ratings
