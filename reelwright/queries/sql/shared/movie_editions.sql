-- The film table, with the video flag, built from each of three editions of the catalog.
-- uses: clean_infoboxes, clean_catalog, starting_catalog, upsert_catalog
WITH editions AS (
    SELECT 'clean' AS edition, * FROM clean_catalog
    UNION ALL BY NAME SELECT 'starting' AS edition, * FROM starting_catalog
    UNION ALL BY NAME SELECT 'updated' AS edition, * FROM upsert_catalog
)
SELECT c.edition, imdb_id, c.id AS kaggle_id, c.title, c.original_title, c.tagline,
       c.belongs_to_collection, i.url AS wikipedia_url, i.imdb_link,
       if(c.runtime = 0, i.running_time, c.runtime) AS runtime,
       if(c.budget = 0, i.budget, c.budget) AS budget,
       if(c.revenue = 0, i.box_office, c.revenue) AS revenue,
       c.release_date, c.popularity, c.vote_average, c.vote_count, c.genres, c.original_language,
       c.overview, c.spoken_languages, i.country, c.production_companies, c.production_countries,
       i.distributor, i.producers, i.director, i.starring, i.cinematography, i.editors, i.writers,
       i.composers, i.based_on, c.video
FROM clean_infoboxes i JOIN editions c USING (imdb_id)
WHERE (i.release_date > '1996-01-01' AND c.release_date < '1965-01-01') IS NOT TRUE
