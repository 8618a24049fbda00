-- uses: build_movies, stream_rating_counts
SELECT m.*, coalesce(COLUMNS('^rating_\d_\d$'), 0) AS "\0"
FROM build_movies m LEFT JOIN stream_rating_counts ON movie_id = kaggle_id
