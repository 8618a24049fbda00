SELECT delivered_on, count(*) AS row_count,
       count(*) FILTER (user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_epoch IS NULL)
           AS incomplete_rows,
       count(*) FILTER (rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS off_scale_rows,
       count(*) FILTER (rated_epoch < epoch(date_trunc('month', delivered_on) - INTERVAL 1 MONTH))
           AS late_rows,
       count(*) FILTER (copy_no > 1) AS resent_rows
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, movie_id, rating, rated_epoch ORDER BY delivered_on) AS copy_no
    FROM ratings
)
GROUP BY delivered_on
