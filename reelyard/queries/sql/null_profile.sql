WITH totals AS (
    SELECT 'movie_metadata' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM movie_metadata) ON COLUMNS(* EXCLUDE (total)))
    UNION ALL
    SELECT 'movie_ratings', *
    FROM (
        UNPIVOT (
            SELECT count(*) AS total, count(COLUMNS(*))
            FROM (SELECT * REPLACE (CASE WHEN NOT isnan(rating) THEN rating END AS rating) FROM movie_ratings)
        ) ON COLUMNS(* EXCLUDE (total))
    )
)
SELECT table_name, name AS column_name, value AS filled_count, total - value AS null_count FROM totals
