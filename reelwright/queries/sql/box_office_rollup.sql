-- uses: build_movies
SELECT (2 - bit_count(grouping(decade, original_language)))::INTEGER AS grouping_level,
       decade, original_language, count(*) AS films, sum(budget) AS total_budget,
       sum(revenue) AS total_revenue, total_revenue / total_budget AS return_ratio
FROM (SELECT *, (year(release_date) // 10 * 10)::INTEGER AS decade FROM build_movies)
WHERE budget > 0 AND revenue > 0
GROUP BY ROLLUP (decade, original_language)
HAVING count(*) > 0
