-- uses: matched_films
SELECT release_date_wiki, release_date_kaggle, count(*) AS films,
       (release_date_wiki - release_date_kaggle)::INTEGER AS days_apart
FROM matched_films
GROUP BY ALL
