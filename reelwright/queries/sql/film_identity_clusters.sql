-- uses: film_records, clean_catalog
WITH RECURSIVE nodes AS (
    SELECT {'source_name': 'infobox', 'pos': pos} AS node, imdb_id, 'url ' || nullif(url, '') AS own
    FROM film_records
    UNION ALL
    SELECT {'source_name': 'catalog', 'pos': pos}, imdb_id, 'id ' || id FROM clean_catalog
), node_keys AS (
    SELECT node, unnest([if(regexp_full_match(imdb_id, 'tt[0-9]{7,}'), imdb_id, NULL), own]) AS link
    FROM nodes
), spokes AS (
    SELECT node, min(node) OVER (PARTITION BY link) AS hub FROM node_keys WHERE link IS NOT NULL
), edges(a, b) AS (
    SELECT node, hub FROM spokes UNION SELECT hub, node FROM spokes
), reached(node, root) AS (
    SELECT node, node FROM nodes ANTI JOIN edges ON a = node AND b < a
    UNION
    SELECT b, root FROM reached JOIN edges ON a = node
), rooted AS (SELECT node, min(root) AS root FROM reached GROUP BY node)
SELECT node.source_name, node.pos, root.source_name AS root_source, root.pos AS root_pos,
       count(*) OVER (PARTITION BY root) AS cluster_size
FROM rooted
