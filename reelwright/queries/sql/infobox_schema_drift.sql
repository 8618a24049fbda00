-- uses: record_cells, page_objects, file_elements
SELECT key_name, count(pos) AS old_records, count(file_id) AS new_records,
       old_records / nullif((SELECT count(*) FROM page_objects), 0) AS old_share,
       new_records / nullif((SELECT count(*) FROM file_elements WHERE status = 'record'), 0)
           AS new_share,
       CASE WHEN old_records = 0 THEN 'added' WHEN new_records = 0 THEN 'vanished' ELSE 'shared' END
           AS status
FROM record_cells
GROUP BY key_name
