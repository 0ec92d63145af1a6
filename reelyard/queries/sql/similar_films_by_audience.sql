-- Every pair is counted, which is affordable at the size of a test.
WITH fans AS (
    SELECT movie_id, user_id, count(*) OVER (PARTITION BY movie_id) AS fan_count
    FROM movie_ratings
    WHERE rating IN (4, 4.5, 5) AND movie_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY movie_id, user_id
),
pairs AS (
    SELECT
        a.movie_id,
        b.movie_id AS similar_movie_id,
        count(*) AS shared_fans,
        count(*) / (max(a.fan_count) + max(b.fan_count) - count(*)) AS similarity
    FROM fans AS a JOIN fans AS b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id
    HAVING count(*) >= 3
)
SELECT
    movie_id,
    similar_movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)::INT AS similarity_rank,
    shared_fans,
    similarity
FROM pairs
QUALIFY similarity_rank <= 10
