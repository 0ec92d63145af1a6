WITH marked AS (
    SELECT
        row_id,
        coalesce(revenue, runtime, spoken_languages, tagline, title, video, vote_average, vote_count) IS NULL AS short,
        short AND adult IN ('True', 'False')
            AND coalesce(popularity, production_companies, production_countries, release_date) IS NULL AS is_head,
        short AND adult NOT IN ('True', 'False') AS is_tail
    FROM movie_metadata
),
torn AS (
    SELECT row_id AS head_id, lead(row_id) OVER (ORDER BY row_id) AS tail_id
    FROM marked
    QUALIFY is_head AND lead(is_tail) OVER (ORDER BY row_id)
)
SELECT *, NULL::BIGINT AS tail_row_id
FROM movie_metadata
WHERE row_id NOT IN (SELECT unnest([head_id, tail_id]) FROM torn)
UNION ALL
SELECT
    h.row_id, h.adult, h.belongs_to_collection, h.budget, h.genres, h.id, h.imdb_id, h.original_language,
    h.original_title, concat(h.overview, chr(10), t.adult), t.belongs_to_collection, t.budget, t.genres, t.id,
    t.imdb_id, t.original_language, t.original_title, t.overview, t.popularity, t.production_companies,
    t.production_countries, t.release_date, t.row_id
FROM torn JOIN movie_metadata AS h ON h.row_id = head_id JOIN movie_metadata AS t ON t.row_id = tail_id
