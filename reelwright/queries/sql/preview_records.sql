WITH numbered AS (SELECT row_number() OVER (ORDER BY pos) - 1 AS row_no, pos, infobox FROM infoboxes)
SELECT 'head' AS section, * FROM numbered WHERE row_no < 5
UNION ALL SELECT 'middle', * FROM numbered WHERE row_no >= 3600 AND row_no < 3605
UNION ALL SELECT 'tail', * FROM numbered WHERE row_no >= (SELECT count(*) - 5 FROM infoboxes)
