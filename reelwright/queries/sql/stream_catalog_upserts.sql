-- uses: typed_exports, starting_catalog
WITH deciding AS (
    SELECT id, update_id, exported_at, * EXCLUDE (pos, id, update_id, exported_at, origin, raw, failures)
    FROM typed_exports
    WHERE update_id IS NOT NULL AND id IS NOT NULL
      AND (adult = 'True' OR adult = 'False' AND len(failures) = 0)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (adult) FROM deciding WHERE adult = 'False'
UNION ALL BY NAME
SELECT * EXCLUDE (pos) FROM starting_catalog ANTI JOIN deciding USING (id)
