-- One row per key of every scraped page.
-- uses: record_cells
SELECT * EXCLUDE (file_id, element_no) FROM record_cells WHERE pos IS NOT NULL
