-- Catalog rows (with a pos), later exports (with an update_id) and the well-formed records of catalog
-- files (with an origin), converted and checked.
-- uses: read_catalog_files
WITH file_records AS (
    SELECT struct_pack(file_id, record_no) AS origin, * EXCLUDE (file_id, record_no, well_formed)
    FROM read_catalog_files
    WHERE well_formed
), exports AS (
    SELECT *,
           '[+-]?[0-9]+' AS whole,
           '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?' AS fraction
    FROM (FROM film_catalog UNION ALL BY NAME FROM catalog_updates UNION ALL BY NAME FROM file_records)
), trimmed AS (
    SELECT * REPLACE (
               trim(budget, ' ') AS budget, trim(id, ' ') AS id, trim(popularity, ' ') AS popularity,
               trim(release_date, ' ') AS release_date, trim(revenue, ' ') AS revenue,
               trim(runtime, ' ') AS runtime, trim(vote_average, ' ') AS vote_average,
               trim(vote_count, ' ') AS vote_count),
           {'budget': budget, 'id': id, 'popularity': popularity, 'release_date': release_date} AS raw
    FROM exports
), typed AS (
    SELECT * EXCLUDE (whole, fraction) REPLACE (
        if(regexp_full_match(budget, whole), TRY_CAST(budget AS BIGINT), NULL) AS budget,
        if(regexp_full_match(id, whole), TRY_CAST(id AS BIGINT), NULL) AS id,
        if(regexp_full_match(vote_count, whole), TRY_CAST(vote_count AS BIGINT), NULL) AS vote_count,
        if(regexp_full_match(popularity, fraction), TRY_CAST(popularity AS DOUBLE), NULL) AS popularity,
        if(regexp_full_match(revenue, fraction), TRY_CAST(revenue AS DOUBLE), NULL) AS revenue,
        if(regexp_full_match(runtime, fraction), TRY_CAST(runtime AS DOUBLE), NULL) AS runtime,
        if(regexp_full_match(vote_average, fraction), TRY_CAST(vote_average AS DOUBLE), NULL)
            AS vote_average,
        if(regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date >= '0001',
           TRY_CAST(release_date AS DATE), NULL) AS release_date,
        video IS NOT DISTINCT FROM 'True' AS video)
    FROM trimmed
)
SELECT *,
       list_filter([
           if(budget IS NULL, {'column_name': 'budget', 'raw_value': raw.budget}, NULL),
           if(id IS NULL AND trim(raw.id, ' ') <> '', {'column_name': 'id', 'raw_value': raw.id}, NULL),
           if(popularity IS NULL AND trim(raw.popularity, ' ') <> '',
              {'column_name': 'popularity', 'raw_value': raw.popularity}, NULL),
           if(release_date IS NULL AND trim(raw.release_date, ' ') <> '',
              {'column_name': 'release_date', 'raw_value': raw.release_date}, NULL)
       ], lambda failure: failure IS NOT NULL) AS failures
FROM typed
