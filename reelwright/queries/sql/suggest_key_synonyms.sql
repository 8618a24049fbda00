-- uses: record_cells, record_traits
WITH cells AS MATERIALIZED (
    SELECT concat(c.pos, '/', c.file_id, '/', c.element_no) AS record, key_name, kind, cell
    FROM record_cells c
    JOIN record_traits t ON c.pos IS NOT DISTINCT FROM t.pos AND c.file_id IS NOT DISTINCT FROM t.file_id
                        AND c.element_no IS NOT DISTINCT FROM t.element_no
    WHERE is_film
), keys AS (
    SELECT key_name, count(*) AS records FROM cells GROUP BY ALL
), held AS (
    SELECT DISTINCT key_name, trim(item ->> '$', ' ') AS value
    FROM (SELECT key_name, unnest(if(kind = 'ARRAY', json_extract(cell, '$[*]'), [cell])) AS item FROM cells)
    WHERE json_type(item) = 'VARCHAR'
), shared AS (
    SELECT a.key_name, b.key_name AS target_key, count(*) AS shared_values
    FROM held a JOIN held b USING (value)
    WHERE value <> ''
    GROUP BY ALL
), joint AS (
    SELECT a.key_name, b.key_name AS target_key, count(*) AS both_keys FROM cells a JOIN cells b USING (record) GROUP BY ALL
), judged AS (
    SELECT s.*, k.records, t.records AS target_records, coalesce(both_keys, 0) AS joint_records,
           k.records * t.records / (SELECT count(DISTINCT record) FROM cells) AS chance
    FROM shared s
    LEFT JOIN joint USING (key_name, target_key)
    JOIN keys k ON k.key_name = s.key_name
    JOIN keys t ON t.key_name = s.target_key
)
SELECT key_name, target_key, records, target_records, joint_records, shared_values
FROM judged
WHERE target_records > records AND chance >= 10 AND joint_records < chance / 2
QUALIFY row_number() OVER (PARTITION BY key_name ORDER BY shared_values DESC, target_key) = 1
