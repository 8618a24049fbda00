-- uses: clean_infoboxes, clean_catalog
SELECT c.pos AS catalog_pos, imdb_id, c.id AS kaggle_id,
       i.title AS title_wiki, c.title AS title_kaggle, i.running_time, c.runtime,
       i.budget AS budget_wiki, c.budget AS budget_kaggle, i.box_office, c.revenue,
       i.release_date AS release_date_wiki, c.release_date AS release_date_kaggle,
       i.language, c.original_language,
       i.production_companies AS production_companies_wiki,
       c.production_companies AS production_companies_kaggle,
       (i.release_date > '1996-01-01' AND c.release_date < '1965-01-01') IS TRUE AS bad_match
FROM clean_infoboxes i JOIN clean_catalog c USING (imdb_id)
