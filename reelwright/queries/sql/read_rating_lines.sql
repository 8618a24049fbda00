WITH lines AS (
    SELECT DISTINCT file_id, line_no, regexp_replace(line_text, '\r$', '') AS line FROM rating_lines
), fields AS (
    SELECT *, [nullif(regexp_replace(trim(part, ' '), '(?s)^"(.*)"$', '\1'), '')
               FOR part IN string_split(line, ',')] AS f
    FROM lines
), judged AS (
    SELECT *,
           CASE WHEN coalesce(line, '') = '' THEN 'blank'
                WHEN line = 'userId,movieId,rating,timestamp' THEN 'header'
                WHEN len(f) <> 4 THEN 'bad_shape'
                WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
                  OR list_bool_or([NOT regexp_full_match(n, '[+-]?[0-9]+') OR TRY_CAST(n AS BIGINT) IS NULL
                                   FOR n IN [f[1], f[2], f[4]] IF n IS NOT NULL]) THEN 'bad_value'
                ELSE 'ok' END AS status,
           if(status = 'ok', f, NULL) AS good
    FROM fields
)
SELECT file_id, line_no, status, good[1]::BIGINT AS user_id, good[2]::BIGINT AS movie_id,
       good[3]::DOUBLE AS rating, good[4]::BIGINT AS rated_epoch
FROM judged
