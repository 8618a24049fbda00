-- uses: matched_films
SELECT 'infobox' AS source_name, language, count(*) AS films
FROM matched_films WHERE NOT bad_match GROUP BY language
UNION ALL
SELECT 'catalog', original_language, count(*)
FROM matched_films WHERE NOT bad_match GROUP BY original_language
