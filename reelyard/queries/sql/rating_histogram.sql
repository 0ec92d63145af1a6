WITH extremes AS (
    SELECT rating, min(rating) OVER () AS lowest, max(rating) OVER () AS highest
    FROM movie_ratings
    WHERE isfinite(rating)
),
binned AS (
    SELECT
        lowest - CASE WHEN lowest = highest THEN 0.5 ELSE 0 END AS lo,
        highest + CASE WHEN lowest = highest THEN 0.5 ELSE 0 END AS hi,
        least(floor(10 * (rating - lo) / (hi - lo)), 9) AS hit
    FROM extremes
),
bins AS (SELECT lo, hi, unnest(range(10))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM binned))
SELECT
    bin,
    lo + bin * (hi - lo) / 10 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
    (SELECT count(*) FROM binned WHERE hit = bin) AS row_count
FROM bins
