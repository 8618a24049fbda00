-- uses: typed_exports
WITH checked AS (
    SELECT unnest(origin), * FROM typed_exports WHERE origin IS NOT NULL AND adult = 'False'
), refused AS (
    SELECT file_id, record_no, 'refused' AS status, column_name AS failed_column, raw_value
    FROM (SELECT file_id, record_no, unnest(failures, recursive := true) FROM checked)
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY column_name, record_no) = 1
)
SELECT file_id, record_no, 'loaded' AS status, budget, id, popularity, release_date
FROM checked ANTI JOIN refused USING (file_id)
UNION ALL BY NAME
FROM refused
