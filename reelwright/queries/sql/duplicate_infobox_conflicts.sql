-- uses: record_traits, merged_infobox_fields
WITH films AS (
    SELECT pos, imdb_id, first(pos) OVER film AS kept_pos,
           full_id <> first(full_id) OVER film AS id_collision
    FROM record_traits
    WHERE is_film AND pos IS NOT NULL AND imdb_id IS NOT NULL
    WINDOW film AS (PARTITION BY imdb_id ORDER BY pos)
)
SELECT f.pos, imdb_id, kept_pos,
       (count(*) FILTER (own.field_value <> kept.field_value))::INTEGER AS conflicting_fields,
       (count(own.field_value) FILTER (kept.field_value IS NULL))::INTEGER AS lost_fields,
       id_collision
FROM films f
JOIN merged_infobox_fields own ON own.pos = f.pos
LEFT JOIN merged_infobox_fields kept ON kept.pos = f.kept_pos AND kept.field = own.field
WHERE f.pos <> kept_pos
GROUP BY ALL
