-- uses: record_traits
SELECT pos, imdb_id, url, pos = min(pos) OVER (PARTITION BY imdb_id) AS is_first
FROM record_traits
WHERE is_film AND pos IS NOT NULL
