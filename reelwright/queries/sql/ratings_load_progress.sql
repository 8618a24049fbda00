WITH deliveries AS (SELECT delivered_on, count(*) AS row_count FROM ratings GROUP BY delivered_on),
batches AS (
    SELECT delivered_on, skipped, least(row_count - skipped, 1000000) AS rows_loaded
    FROM (SELECT *, unnest(range(0, row_count, 1000000)) AS skipped FROM deliveries)
)
SELECT row_number() OVER so_far AS batch_no, delivered_on, rows_loaded,
       (sum(rows_loaded) OVER so_far - rows_loaded)::BIGINT AS from_row,
       (sum(rows_loaded) OVER so_far)::BIGINT AS to_row
FROM batches
WINDOW so_far AS (ORDER BY delivered_on, skipped)
