-- uses: matched_films
SELECT catalog_pos, imdb_id, title_wiki, title_kaggle
FROM matched_films
WHERE (title_wiki = title_kaggle) IS NOT TRUE
