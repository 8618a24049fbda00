-- uses: first_film_cells, unparsed_values, normalize_release_dates
WITH used AS (
    SELECT field, pos, flat_text FROM first_film_cells SEMI JOIN unparsed_values USING (field, flat_text)
    UNION ALL
    SELECT field, pos, flat_text FROM first_film_cells JOIN normalize_release_dates USING (pos)
    WHERE field = 'Release date' AND (release_date IS NULL OR date_form = 4 AND length(flat_text) > 4)
), cut AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY field) AS field_values,
           translate(flat_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_replace(regexp_replace(lowered, '[0-9]+', '9', 'g'), '[\s\pZ\x0B\x85]+', ' ', 'g') AS spaced,
           regexp_extract_all(trim(spaced, ' '), '\pL+|\PL+') AS pieces
    FROM used
), common AS (
    SELECT field, list(piece) AS pieces
    FROM (
        SELECT field, piece
        FROM (SELECT field, field_values, unnest(list_distinct(pieces)) AS piece FROM cut)
        GROUP BY field, piece, field_values
        HAVING 50 * count(*) >= field_values
    )
    GROUP BY field
), shaped AS (
    SELECT field, pos, flat_text,
           coalesce(array_to_string([
               CASE WHEN p IN ('january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                               'september', 'october', 'november', 'december') THEN 'M'
                    WHEN list_contains(common.pieces, p) OR NOT regexp_matches(p, '\pL') THEN p
                    ELSE 'W' END
               FOR p IN cut.pieces], ''), '') AS shape
    FROM cut LEFT JOIN common USING (field)
)
SELECT field, shape, count(*) AS records, min(pos) AS first_pos, arg_min(flat_text, pos) AS example,
       row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, min(pos)) AS place
FROM shaped
GROUP BY field, shape
