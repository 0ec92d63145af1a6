-- uses: dedup_films, clean_metadata
WITH scraped AS (SELECT imdb_id, count(*) AS n FROM dedup_films GROUP BY imdb_id),
listed AS (SELECT imdb_id, count(*) AS n FROM clean_metadata GROUP BY imdb_id)
SELECT
    coalesce(scraped.imdb_id, listed.imdb_id) AS imdb_id,
    coalesce(scraped.n, 0) AS infobox_rows,
    coalesce(listed.n, 0) AS metadata_rows,
    infobox_rows * metadata_rows AS pair_count,
    CASE
        WHEN metadata_rows = 0 THEN 'infobox_only'
        WHEN infobox_rows = 0 THEN 'metadata_only'
        WHEN pair_count = 1 THEN 'matched'
        ELSE 'fan_out'
    END AS outcome
FROM scraped FULL JOIN listed ON scraped.imdb_id IS NOT DISTINCT FROM listed.imdb_id
