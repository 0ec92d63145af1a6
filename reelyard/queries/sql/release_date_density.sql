-- uses: match_sources
WITH points AS (
    SELECT release_date_wiki - DATE '1970-01-01' AS x, release_date_kaggle - DATE '1970-01-01' AS y
    FROM match_sources
    WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
),
scaled AS (
    SELECT
        10 * (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) AS across,
        10 * (y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0) AS up
    FROM points
)
SELECT
    least(floor(coalesce(across, 0)), 9)::INT AS x_bin,
    least(floor(coalesce(up, 0)), 9)::INT AS y_bin,
    count(*) AS pair_count
FROM scaled
GROUP BY ALL
