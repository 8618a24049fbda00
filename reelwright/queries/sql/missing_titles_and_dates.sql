-- uses: matched_films
SELECT catalog_pos, 'title_kaggle' AS missing_column, imdb_id
FROM matched_films WHERE coalesce(title_kaggle, '') = ''
UNION ALL
SELECT catalog_pos, 'release_date_wiki', imdb_id FROM matched_films WHERE release_date_wiki IS NULL
UNION ALL
SELECT catalog_pos, 'release_date_kaggle', imdb_id FROM matched_films WHERE release_date_kaggle IS NULL
