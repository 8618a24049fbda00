-- uses: film_records, record_traits, normalize_money, normalize_release_dates, normalize_running_times
SELECT pos, imdb_id, title, box_office, budget, release_date, running_time, records_seen
FROM (SELECT min(pos) AS pos, count(*) AS records_seen FROM film_records GROUP BY imdb_id)
JOIN record_traits USING (pos)
JOIN normalize_money USING (pos)
JOIN normalize_release_dates USING (pos)
JOIN normalize_running_times USING (pos)
