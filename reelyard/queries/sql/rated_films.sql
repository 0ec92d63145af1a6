-- One movies row per film number, with its audience.
-- uses: reconciled, counted_ratings
WITH films AS (
    SELECT *
    FROM reconciled
    WHERE kaggle_id IS NOT NULL
    QUALIFY row_id_kaggle = min(row_id_kaggle) OVER (PARTITION BY kaggle_id)
),
audiences AS (
    SELECT kaggle_id, count(rating) AS rating_count, count(*) FILTER (rating >= 4) AS high_count, sum(rating) AS stars
    FROM films LEFT JOIN counted_ratings ON movie_id = kaggle_id
    GROUP BY kaggle_id
)
SELECT * FROM films JOIN audiences USING (kaggle_id)
