-- uses: dated_ratings
WITH gaps AS (
    SELECT user_id, rated_at,
           rated_epoch - lag(rated_epoch) OVER (PARTITION BY user_id ORDER BY rated_epoch) AS gap
    FROM dated_ratings
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS row_count
FROM (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY rated_at) AS session_no
    FROM gaps
)
GROUP BY user_id, session_no
