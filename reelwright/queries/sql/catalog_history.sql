-- uses: typed_exports, starting_catalog
WITH deciding AS (
    SELECT * EXCLUDE (pos, origin, raw, failures)
    FROM typed_exports
    WHERE update_id IS NOT NULL AND id IS NOT NULL
      AND (adult = 'True' OR adult = 'False' AND len(failures) = 0)
    QUALIFY row_number() OVER (PARTITION BY id, exported_at ORDER BY update_id DESC) = 1
), events AS (
    SELECT id, update_id, exported_at, coalesce(exported_at, '-infinity') AS moment,
           if(adult = 'True', NULL, struct_pack(
               belongs_to_collection, budget, genres, imdb_id, original_language, original_title, overview,
               popularity, production_companies, production_countries, release_date, revenue, runtime,
               spoken_languages, tagline, title, video, vote_average, vote_count)) AS film
    FROM (FROM deciding UNION ALL BY NAME FROM starting_catalog)
), changes AS (
    SELECT * FROM events QUALIFY film IS DISTINCT FROM lag(film) OVER (PARTITION BY id ORDER BY moment)
), periods AS (
    SELECT *, lead(exported_at) OVER (PARTITION BY id ORDER BY moment) AS valid_to FROM changes
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY moment))::INTEGER AS version_no,
       update_id, exported_at AS valid_from, valid_to, unnest(film)
FROM periods
WHERE film IS NOT NULL
