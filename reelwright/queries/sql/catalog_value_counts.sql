SELECT column_name, raw_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value) AS frequency_rank
FROM (
    SELECT 'adult' AS column_name, adult AS raw_value FROM film_catalog
    UNION ALL SELECT 'video', video FROM film_catalog WHERE adult = 'False'
)
WHERE raw_value IS NOT NULL
GROUP BY column_name, raw_value
