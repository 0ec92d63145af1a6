-- uses: language_value_counts, build_movies
SELECT
    'infobox' AS source,
    coalesce(sum(pair_count), 0)::BIGINT AS total_with_nulls,
    coalesce(sum(pair_count) FILTER (kind != 'missing'), 0)::BIGINT AS total_without_nulls
FROM language_value_counts
UNION ALL
SELECT 'metadata', count(*), count(original_language) FROM build_movies
