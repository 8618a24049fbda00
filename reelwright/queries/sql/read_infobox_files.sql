-- uses: file_elements, record_cells
SELECT file_id, element_no, status,
       if(status = 'record', count(key_name), NULL)::INTEGER AS key_count,
       if(status = 'record', count(*) FILTER (kind = 'NULL'), NULL)::INTEGER AS null_keys,
       if(status = 'record', count(*) FILTER (kind = 'ARRAY'), NULL)::INTEGER AS list_keys,
       max(cell_string) FILTER (key_name = 'url') AS url,
       max(cell_string) FILTER (key_name = 'title') AS title
FROM file_elements LEFT JOIN record_cells USING (file_id, element_no)
GROUP BY file_id, element_no, status
