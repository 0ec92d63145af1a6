-- uses: film_fields
SELECT
    attribute,
    regexp_replace(
        regexp_replace(regexp_replace(value_text, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g'),
        '[\s\x0b\x85\pZ]+', ' ', 'g'
    ) AS shape,
    count(*) AS film_count,
    min(value_text) AS example
FROM film_fields
WHERE attribute IN ('Box office', 'Budget', 'Release date', 'Running time') AND value_text IS NOT NULL
GROUP BY attribute, shape
