WITH heads AS (SELECT *, lead(pos) OVER (ORDER BY pos) AS tail_pos FROM film_catalog)
SELECT h.pos, h.tail_pos, h.adult, h.belongs_to_collection, h.budget, h.genres, h.id, h.imdb_id,
       h.original_language, h.original_title, coalesce(h.overview, '') || chr(10) || t.adult AS overview,
       t.belongs_to_collection AS popularity, t.budget AS production_companies,
       t.genres AS production_countries, t.id AS release_date, t.imdb_id AS revenue,
       t.original_language AS runtime, t.original_title AS spoken_languages, t.overview AS tagline,
       t.popularity AS title, t.production_companies AS video, t.production_countries AS vote_average,
       t.release_date AS vote_count
FROM heads h JOIN film_catalog t ON t.pos = h.tail_pos
WHERE h.adult IN ('True', 'False') AND t.adult NOT IN ('True', 'False')
  AND coalesce(h.popularity, h.production_companies, h.production_countries, h.release_date, h.revenue,
               h.runtime, h.spoken_languages, h.tagline, h.title, h.video, h.vote_average, h.vote_count) IS NULL
  AND coalesce(t.revenue, t.runtime, t.spoken_languages, t.tagline, t.title, t.video, t.vote_average,
               t.vote_count) IS NULL
