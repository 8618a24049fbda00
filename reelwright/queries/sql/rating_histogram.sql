WITH marks AS (SELECT rating FROM ratings WHERE NOT isnan(rating)),
extent AS (
    SELECT if(min(rating) = max(rating), 0.5, 0) AS margin,
           min(rating) - margin AS low, max(rating) + margin AS high
    FROM marks
    HAVING count(*) > 0
), bins AS (
    SELECT bin_no::INTEGER AS bin_no, low + (high - low) * (bin_no - 1) / 10 AS lower_edge,
           low + (high - low) * bin_no / 10 AS upper_edge
    FROM (SELECT *, unnest(range(1, 11)) AS bin_no FROM extent)
)
SELECT bins.*, count(rating) AS rating_count
FROM bins LEFT JOIN marks ON rating >= lower_edge AND (rating < upper_edge OR bin_no = 10)
GROUP BY ALL
