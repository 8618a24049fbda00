-- A file is cut into fields, each with what ends it. Counting line ends then numbers the records.
WITH pieces AS (
    SELECT file_id,
           regexp_extract_all(file_text || chr(10), '(?:"(?:[^"]|"")*"|[^,\n]*?)(?:,|\r?\n)') AS cut
    FROM catalog_files
), fields AS (
    SELECT file_id, place, regexp_replace(piece, '(?:,|\r?\n)$', '') AS written,
           count(*) FILTER (suffix(piece, chr(10))) OVER (
               PARTITION BY file_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM (SELECT file_id, generate_subscripts(cut, 1) AS place, unnest(cut) AS piece FROM pieces)
), records AS (
    SELECT file_id,
           (row_number() OVER (PARTITION BY file_id ORDER BY line) - 1)::INTEGER AS record_no,
           list(nullif(if(written LIKE '"%', replace(written[2:-2], '""', '"'), written), '')
                ORDER BY place) AS texts
    FROM fields
    GROUP BY file_id, line
    HAVING count(*) > 1 OR max(written) <> ''
), headers AS (SELECT file_id, texts AS header FROM records WHERE record_no = 0)
SELECT file_id, record_no, len(texts) = len(header) AS well_formed,
       texts[list_position(header, 'adult')] AS adult,
       texts[list_position(header, 'belongs_to_collection')] AS belongs_to_collection,
       texts[list_position(header, 'budget')] AS budget,
       texts[list_position(header, 'genres')] AS genres,
       texts[list_position(header, 'id')] AS id,
       texts[list_position(header, 'imdb_id')] AS imdb_id,
       texts[list_position(header, 'original_language')] AS original_language,
       texts[list_position(header, 'original_title')] AS original_title,
       texts[list_position(header, 'overview')] AS overview,
       texts[list_position(header, 'popularity')] AS popularity,
       texts[list_position(header, 'production_companies')] AS production_companies,
       texts[list_position(header, 'production_countries')] AS production_countries,
       texts[list_position(header, 'release_date')] AS release_date,
       texts[list_position(header, 'revenue')] AS revenue,
       texts[list_position(header, 'runtime')] AS runtime,
       texts[list_position(header, 'spoken_languages')] AS spoken_languages,
       texts[list_position(header, 'tagline')] AS tagline,
       texts[list_position(header, 'title')] AS title,
       texts[list_position(header, 'video')] AS video,
       texts[list_position(header, 'vote_average')] AS vote_average,
       texts[list_position(header, 'vote_count')] AS vote_count
FROM records JOIN headers USING (file_id)
WHERE record_no > 0
