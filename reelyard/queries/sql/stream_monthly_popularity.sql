-- uses: rating_timestamps, clean_metadata
WITH monthly AS (
    SELECT date_trunc('month', rated_at)::DATE AS month_start, movie_id, count(*) AS high_count
    FROM rating_timestamps
    WHERE user_id IS NOT NULL AND rating IN (4, 4.5, 5) AND rated_at IS NOT NULL
    GROUP BY ALL
),
titles AS (SELECT id AS movie_id, first(title ORDER BY row_id) AS title FROM clean_metadata GROUP BY id)
SELECT
    month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY high_count DESC, movie_id)::INT AS month_rank,
    movie_id,
    title,
    high_count
FROM monthly JOIN titles USING (movie_id)
QUALIFY month_rank <= 10
