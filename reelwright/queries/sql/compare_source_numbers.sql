-- uses: measure_values
SELECT comparison, round(coalesce(x, 0)) AS wiki_value, round(coalesce(y, 0)) AS kaggle_value,
       count(*) AS films
FROM (
    SELECT measure AS comparison, wiki_value AS x, kaggle_value AS y FROM measure_values
    UNION ALL
    SELECT 'revenue_below_billion', wiki_value, kaggle_value FROM measure_values
    WHERE measure = 'revenue' AND wiki_value < 1e9
)
GROUP BY ALL
