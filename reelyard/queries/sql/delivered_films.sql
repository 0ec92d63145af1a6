-- The delivered records that describe films.
-- uses: read_infobox_files
SELECT
    file_id,
    record_no,
    max(nullif(regexp_extract(strings[1], 'tt[0-9]{7}'), '')) FILTER (attribute = 'imdb_link' AND kind = 'string')
        AS imdb_id,
    max(strings[1]) FILTER (attribute = 'url' AND kind = 'string') AS url,
    max(strings[1]) FILTER (attribute = 'title' AND kind = 'string') AS title
FROM read_infobox_files
GROUP BY file_id, record_no
HAVING bool_or(attribute IN ('Director', 'Directed by'))
    AND bool_or(attribute = 'imdb_link')
    AND NOT bool_or(attribute = 'No. of episodes')
