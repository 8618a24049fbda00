WITH counts AS (
    SELECT 'film_catalog' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM film_catalog
    UNION ALL BY NAME
    SELECT 'ratings' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM ratings
)
SELECT table_name, column_name, total - filled_count AS null_count, filled_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total)) INTO NAME column_name VALUE filled_count)
