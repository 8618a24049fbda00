-- uses: compare_source_numbers, matched_films
WITH pairs AS (
    SELECT comparison, wiki_value AS x, kaggle_value AS y
    FROM (SELECT *, unnest(range(films)) FROM compare_source_numbers)
    UNION ALL
    SELECT 'release_date', release_date_wiki - DATE '1970-01-01', release_date_kaggle - DATE '1970-01-01'
    FROM matched_films
    WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
), banded AS (
    SELECT *, count(*) OVER (PARTITION BY comparison) AS n,
           (32 * (rank() OVER (PARTITION BY comparison ORDER BY x) - 1) // n)::INTEGER AS wiki_band,
           (32 * (rank() OVER (PARTITION BY comparison ORDER BY y) - 1) // n)::INTEGER AS kaggle_band
    FROM pairs
)
SELECT comparison, wiki_band, kaggle_band, count(*) AS films,
       min(x) AS wiki_min, max(x) AS wiki_max, min(y) AS kaggle_min, max(y) AS kaggle_max
FROM banded
GROUP BY ALL
