-- uses: standard_cells
WITH found AS (
    SELECT pos,
           regexp_extract(regexp_replace(flat_text, '[\pZ\x0B\x85]', ' ', 'g'),
                          '(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m', ['h', 'rest', 'm']) AS part
    FROM standard_cells
    WHERE field = 'Running time' AND kind <> 'NULL'
)
SELECT pos,
       coalesce(nullif(('0' || part.m)::DOUBLE, 0),
                60 * ('0' || part.h)::DOUBLE + ('0' || part.rest)::DOUBLE) AS running_time
FROM infoboxes LEFT JOIN found USING (pos)
