-- uses: movie_editions
WITH films AS (
    SELECT edition, kaggle_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (edition, video)))) AS body
    FROM movie_editions
    WHERE edition <> 'clean'
), cells AS (
    SELECT edition, kaggle_id, unnest(json_keys(body)) AS name,
           generate_subscripts(json_keys(body), 1) AS place, unnest(body ->> '$.*') AS cell
    FROM films
), compared AS (
    SELECT kaggle_id, name, place, count(*) AS editions, min(edition) AS first_edition,
           max(cell) FILTER (edition = 'starting') AS was, max(cell) FILTER (edition = 'updated') AS now,
           was IS NOT DISTINCT FROM now OR (
               name IN ('runtime', 'budget', 'revenue', 'popularity', 'vote_average')
               AND abs(TRY_CAST(was AS DOUBLE) / TRY_CAST(now AS DOUBLE) - 1) <= 1e-9) IS TRUE AS same
    FROM cells
    GROUP BY kaggle_id, name, place
), changes AS (
    SELECT kaggle_id,
           CASE WHEN editions = 2 THEN 'update' WHEN first_edition = 'starting' THEN 'delete'
                ELSE 'insert' END AS change_type,
           string_agg(name, ',' ORDER BY place) FILTER (editions = 2) AS changed_columns
    FROM compared
    WHERE NOT same
    GROUP BY ALL
)
SELECT c.*, title, runtime, budget, revenue
FROM changes c LEFT JOIN movie_editions m ON m.kaggle_id = c.kaggle_id AND edition = 'updated'
