-- uses: movie_editions
WITH films AS (SELECT * EXCLUDE (edition) FROM movie_editions WHERE edition = 'clean'),
counts AS (SELECT [count(DISTINCT [COLUMNS(*)]), count(COLUMNS(*))] FROM films)
SELECT column_name, found[1] = 1 AS is_constant, found = [1, 0] AS all_null
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE found)
