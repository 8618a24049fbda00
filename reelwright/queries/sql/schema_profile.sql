-- uses: build_movies
WITH counts AS (
    SELECT {'data_type': replace(lower(typeof(any_value(COLUMNS(*)))), 'varchar', 'string'),
            'null_count': count(*) - count(COLUMNS(*)),
            'filled_count': count(COLUMNS(*))}
    FROM build_movies
)
SELECT generate_subscripts(figures, 1)::INTEGER AS column_no, unnest(column_names) AS column_name,
       unnest(figures, recursive := true)
FROM (SELECT json_keys(to_json(counts)) AS column_names, [*COLUMNS(*)] AS figures FROM counts)
