-- uses: typed_exports
SELECT pos, id, * EXCLUDE (pos, id, adult, update_id, exported_at, origin, raw, failures)
FROM typed_exports
WHERE pos IS NOT NULL AND adult = 'False' AND len(failures) = 0
