-- uses: measure_values
SELECT measure,
       CASE WHEN kaggle_value <> 0 THEN 'catalog' WHEN kaggle_value IS NULL THEN 'catalog_null'
            WHEN wiki_value IS NULL THEN 'unfilled' ELSE 'infobox' END AS origin,
       count(*) AS films,
       sum(if(kaggle_value = 0, wiki_value, kaggle_value)) AS total
FROM measure_values
WHERE NOT bad_match
GROUP BY ALL
