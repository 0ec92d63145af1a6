-- The non-empty lines after each rating file's header, typed, and whether each is well-formed.
WITH lines AS (SELECT file_id, unnest(regexp_split_to_array(file_text, '\r?\n')[2:]) AS line FROM rating_files),
split AS (SELECT file_id, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields FROM lines WHERE line != '')
SELECT
    file_id,
    try_cast(regexp_extract(fields[1], '^[+-]?\d+$') AS BIGINT) AS user_id,
    try_cast(regexp_extract(fields[2], '^[+-]?\d+$') AS BIGINT) AS movie_id,
    try_cast(regexp_extract(fields[3], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS rating,
    try_cast(regexp_extract(fields[4], '^[+-]?\d+$') AS BIGINT) AS epoch_seconds,
    len(fields) = 4
        AND (fields[1] = '' OR user_id IS NOT NULL)
        AND (fields[2] = '' OR movie_id IS NOT NULL)
        AND (fields[3] = '' OR coalesce(isfinite(rating), false))
        AND (fields[4] = '' OR epoch_seconds IS NOT NULL) AS well_formed
FROM split
