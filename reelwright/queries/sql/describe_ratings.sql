SELECT count(*) AS rating_count, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating,
       min(rating) AS min_rating, quantile_cont(rating, 0.25) AS p25,
       quantile_cont(rating, 0.5) AS p50, quantile_cont(rating, 0.75) AS p75, max(rating) AS max_rating
FROM ratings
WHERE NOT isnan(rating)
