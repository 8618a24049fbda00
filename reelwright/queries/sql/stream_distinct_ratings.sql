SELECT DISTINCT user_id, movie_id, rating, rated_epoch FROM ratings
