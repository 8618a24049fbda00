-- One row per joined pair and measure.
-- uses: matched_films
SELECT 'runtime' AS measure, running_time AS wiki_value, runtime AS kaggle_value, bad_match
FROM matched_films
UNION ALL SELECT 'budget', budget_wiki, budget_kaggle, bad_match FROM matched_films
UNION ALL SELECT 'revenue', box_office, revenue, bad_match FROM matched_films
