-- The last clean row of each catalog id.
-- uses: clean_catalog
SELECT * FROM clean_catalog WHERE id IS NOT NULL QUALIFY pos = max(pos) OVER (PARTITION BY id)
