SELECT user_id, movie_id, rating, rated_epoch, delivered_on FROM ratings
