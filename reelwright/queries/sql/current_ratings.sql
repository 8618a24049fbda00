-- uses: valid_ratings
SELECT user_id, movie_id, rating, rated_epoch, delivered_on
FROM valid_ratings
WHERE rated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, delivered_on DESC, rating DESC) = 1
