-- One row per record that has attributes, with the tests that make it a film and its identifiers.
-- uses: attributes
SELECT
    row_id,
    bool_or(attribute IN ('Director', 'Directed by')) AS has_director,
    bool_or(attribute = 'imdb_link') AS has_link,
    bool_or(attribute = 'No. of episodes') AS is_series,
    has_director AND has_link AND NOT is_series AS is_film,
    max(value_text) FILTER (attribute = 'url' AND kind = 'string') AS url,
    max(value_text) FILTER (attribute = 'title' AND kind = 'string') AS title,
    max(value_text) FILTER (attribute = 'imdb_link' AND kind = 'string') AS imdb_link,
    nullif(regexp_extract(imdb_link, 'tt[0-9]{7}'), '') AS imdb_id,
    count(*)::INT AS attribute_count
FROM attributes
GROUP BY row_id
