-- uses: matched_films, clean_catalog
SELECT catalog_pos, m.imdb_id, original_title, title_wiki
FROM matched_films m JOIN clean_catalog ON pos = catalog_pos
WHERE NOT bad_match AND coalesce(title_kaggle, '') = ''
