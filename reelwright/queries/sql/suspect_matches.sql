-- uses: matched_films
SELECT catalog_pos, imdb_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle
FROM matched_films
WHERE bad_match
