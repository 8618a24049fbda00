-- The rating log with the UTC time and day of each row that has a plausible one.
SELECT *,
       CASE WHEN rated_epoch >= epoch(DATE '1677-01-01') AND rated_epoch < epoch(DATE '2263-01-01')
            THEN make_timestamp(rated_epoch * 1000000) END AS rated_at,
       rated_at::DATE AS rated_on
FROM ratings
