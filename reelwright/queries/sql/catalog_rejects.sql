-- uses: typed_exports
SELECT *, if(trim(raw_value, ' ') <> '', 'malformed', 'missing') AS reason
FROM (
    SELECT pos, unnest(failures, recursive := true)
    FROM typed_exports
    WHERE pos IS NOT NULL AND adult = 'False'
)
