-- The release date of every record that gives one.
-- uses: ranked_attributes
WITH found AS (
    SELECT
        row_id,
        value_text,
        '(?:January|February|March|April|May|June|July|August|September|October|November|December)' AS months,
        regexp_extract(
            value_text,
            months || '[\s\x0b\x85\pZ][123]\d,[\s\x0b\x85\pZ]\d{4}|\d{4}.[01]\d.[123]\d|'
                || months || '[\s\x0b\x85\pZ]\d{4}|\d{4}'
        ) AS shape,
        regexp_replace(shape, '[\s\x0b\x85\pZ]', ' ', 'g') AS plain
    FROM ranked_attributes
    WHERE unified = 'Release date' AND place = 1
),
dated AS (
    SELECT row_id, value_text, CASE
        WHEN regexp_matches(plain, '^[A-Z]') THEN try_strptime(plain, ['%B %d, %Y', '%B %Y'])::DATE
        WHEN length(plain) = 10 THEN try_cast(plain[1:4] || '-' || plain[6:7] || '-' || plain[9:10] AS DATE)
        WHEN length(plain) = 4 THEN try_cast(plain || '-01-01' AS DATE)
    END AS parsed
    FROM found
)
SELECT row_id, value_text, CASE WHEN parsed >= DATE '0001-01-01' THEN parsed END AS release_date FROM dated
