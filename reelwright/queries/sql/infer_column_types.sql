-- uses: standard_cells, film_records, read_rating_lines
WITH catalog AS (
    SELECT * EXCLUDE (pos) FROM (FROM film_catalog UNION ALL BY NAME SELECT NULL AS pos)
), rating_fields AS (
    SELECT [regexp_replace(trim(part, ' '), '(?s)^"(.*)"$', '\1')
            FOR part IN string_split(regexp_replace(line_text, '\r$', ''), ',')] AS texts
    FROM (SELECT DISTINCT * FROM rating_lines) JOIN read_rating_lines USING (file_id, line_no)
    WHERE status IN ('ok', 'bad_value')
    UNION ALL SELECT []
), cells AS (
    SELECT 'catalog' AS source_name, * FROM catalog UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'infobox', field, cell_text FROM standard_cells JOIN film_records USING (pos) WHERE is_first
    UNION ALL SELECT 'ratings', unnest(['userId', 'movieId', 'rating', 'timestamp']), unnest(texts) FROM rating_fields
), counted AS (
    SELECT source_name, column_name, count(v) AS value_count,
           count(v) FILTER (NOT regexp_full_match(v, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]')) AS not_boolean,
           count(v) FILTER (NOT regexp_full_match(v, '[+-]?[0-9]+') OR TRY_CAST(v AS BIGINT) IS NULL) AS not_integer,
           count(v) FILTER (NOT regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS not_decimal,
           count(v) FILTER (NOT regexp_full_match(v, '\d{4}-\d\d-\d\d') OR v < '0001' OR TRY_CAST(v AS DATE) IS NULL)
               AS not_date
    FROM (SELECT *, nullif(trim(text, ' '), '') AS v FROM cells)
    GROUP BY ALL
)
SELECT source_name, column_name, value_count,
       CASE 0 WHEN value_count THEN 'empty' WHEN not_boolean THEN 'boolean' WHEN not_integer THEN 'integer'
              WHEN not_decimal THEN 'decimal' WHEN not_date THEN 'date' ELSE 'string' END AS inferred_type,
       not_boolean, not_integer, not_decimal, not_date
FROM counted
