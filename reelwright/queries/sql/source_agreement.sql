-- uses: measure_values
WITH known AS (
    SELECT measure, round(wiki_value) AS x, round(kaggle_value) AS y
    FROM measure_values
    WHERE NOT bad_match AND x > 0 AND y > 0
)
SELECT measure, count(x) AS pairs, count(*) FILTER (x = y) AS equal_pairs,
       count(*) FILTER (x >= 10 * y OR y >= 10 * x) AS tenfold_pairs,
       median(abs(x - y)) AS median_gap,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM (VALUES ('runtime'), ('budget'), ('revenue')) measures(measure) LEFT JOIN known USING (measure)
GROUP BY measure
