-- uses: stream_catalog_upserts
SELECT * EXCLUDE (exported_at) FROM stream_catalog_upserts
