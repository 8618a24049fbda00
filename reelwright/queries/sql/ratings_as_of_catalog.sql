-- uses: dated_ratings, catalog_history
SELECT user_id, movie_id, rating, rated_epoch,
       CASE WHEN rated_at IS NULL THEN 'no_time'
            WHEN (movie_id IN (SELECT id FROM catalog_history)) IS NOT TRUE THEN 'unknown_film'
            WHEN version_no IS NULL THEN 'not_listed'
            ELSE 'matched' END AS status,
       version_no, title, budget, revenue, popularity, vote_average, vote_count
FROM dated_ratings
LEFT JOIN catalog_history
  ON id = movie_id AND rated_at >= coalesce(valid_from, '-infinity') AND rated_at < coalesce(valid_to, 'infinity')
