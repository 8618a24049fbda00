-- uses: film_records, merged_infobox_fields, infobox_column_pruning
-- uses: normalize_money, normalize_release_dates, normalize_running_times
WITH dense AS (SELECT field FROM infobox_column_pruning WHERE kept),
texts AS (
    SELECT pos, map_from_entries(list((field, field_value))) AS cell
    FROM merged_infobox_fields SEMI JOIN dense USING (field)
    GROUP BY pos
)
SELECT pos, imdb_id, cell['url'] AS url, cell['title'] AS title, cell['imdb_link'] AS imdb_link,
       cell['Director'] AS director, cell['Producer(s)'] AS producers, cell['Writer(s)'] AS writers,
       cell['Based on'] AS based_on, cell['Starring'] AS starring, cell['Composer(s)'] AS composers,
       cell['Cinematography'] AS cinematography, cell['Editor(s)'] AS editors,
       cell['Production company(s)'] AS production_companies, cell['Distributor'] AS distributor,
       cell['Country'] AS country, cell['Language'] AS language,
       if('Box office' IN (FROM dense), box_office, NULL) AS box_office,
       if('Budget' IN (FROM dense), budget, NULL) AS budget,
       if('Release date' IN (FROM dense), release_date, NULL) AS release_date,
       if('Running time' IN (FROM dense), running_time, NULL) AS running_time
FROM film_records
LEFT JOIN texts USING (pos)
JOIN normalize_money USING (pos)
JOIN normalize_release_dates USING (pos)
JOIN normalize_running_times USING (pos)
WHERE is_first
