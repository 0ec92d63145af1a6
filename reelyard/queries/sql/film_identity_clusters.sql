-- Plain reachability, which is affordable at the size of a test.
-- uses: pages, clean_metadata
WITH RECURSIVE members AS (
    SELECT {'source': 'infobox', 'row_id': row_id} AS member, [imdb_id, 'url ' || nullif(url, '')] AS ties
    FROM pages
    WHERE is_film
    UNION ALL
    SELECT {'source': 'metadata', 'row_id': row_id}, [CASE WHEN imdb_id ^@ 'tt' THEN imdb_id END, 'id ' || id]
    FROM clean_metadata
),
tied AS (SELECT member, unnest(ties) AS tie FROM members),
reached(origin, member) AS (
    SELECT member, member FROM members
    UNION
    SELECT origin, there.member FROM reached JOIN tied AS here USING (member) JOIN tied AS there USING (tie)
)
SELECT
    origin.source AS source,
    origin.row_id AS row_id,
    min(member).source AS cluster_source,
    min(member).row_id AS cluster_row_id,
    count(*) AS cluster_size
FROM reached
GROUP BY origin
