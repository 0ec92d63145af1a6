-- uses: clean_metadata, match_sources, good_matches
SELECT
    movie_id,
    count(*) AS row_count,
    CASE
        WHEN movie_id IN (SELECT id FROM match_sources) THEN 'date_conflict'
        WHEN movie_id IN (SELECT id FROM clean_metadata) THEN 'no_infobox'
        ELSE 'no_metadata'
    END AS reason
FROM movie_ratings ANTI JOIN good_matches ON id = movie_id
WHERE movie_id IS NOT NULL
GROUP BY movie_id
