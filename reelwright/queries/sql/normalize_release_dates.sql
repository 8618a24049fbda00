-- uses: standard_cells
WITH texts AS (
    SELECT pos, flat_text,
           ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
            'October', 'November', 'December'] AS months,
           '(?:' || array_to_string(months, '|') || ')' AS month_name,
           '[\s\pZ\x0B\x85]' AS space,
           [month_name || space || '[123]\d,' || space || '\d{4}',
            '\d{4}.[01]\d.[123]\d',
            month_name || space || '\d{4}',
            '\d{4}'] AS forms,
           regexp_extract(flat_text, array_to_string(forms, '|')) AS written
    FROM standard_cells
    WHERE field = 'Release date' AND kind IN ('VARCHAR', 'ARRAY')
), formed AS MATERIALIZED (
    SELECT *, list_position([regexp_full_match(written, form) FOR form IN forms], true) AS date_form
    FROM texts
    WHERE written <> ''
), parts AS (
    SELECT pos, date_form,
           if(date_form = 2, written[:4], written[-4:])::INTEGER AS y,
           CASE date_form WHEN 2 THEN written[6:7]::INTEGER WHEN 4 THEN 1
                ELSE list_position(months, regexp_extract(written, '[A-Za-z]+')) END AS m,
           CASE date_form WHEN 1 THEN written[-8:-7] WHEN 2 THEN written[9:] ELSE '1' END::INTEGER AS d
    FROM formed
)
SELECT pos, if(y BETWEEN 1677 AND 2262, TRY(make_date(y, m, d)), NULL) AS release_date, date_form
FROM infoboxes LEFT JOIN parts USING (pos)
