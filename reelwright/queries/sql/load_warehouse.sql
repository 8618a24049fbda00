-- uses: build_movies, load_ratings
WITH one_load AS (
    SELECT 'movies' AS table_name, count(*) AS row_count, count(DISTINCT kaggle_id) AS film_ids,
           (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) FROM build_movies)) AS cells
    FROM build_movies
    UNION ALL
    SELECT 'ratings', count(*), count(DISTINCT movie_id),
           (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) FROM load_ratings))
    FROM load_ratings
)
SELECT run_no, table_name,
       row_count * if(table_name = 'ratings', run_no, 1) AS row_count,
       film_ids,
       cells::BIGINT * if(table_name = 'ratings', run_no, 1) AS filled_cells
FROM (SELECT *, unnest([1, 2]) AS run_no FROM one_load)
