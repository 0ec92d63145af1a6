-- uses: film_fields
SELECT
    row_id,
    value_text,
    coalesce(try_cast(parts.hours AS DOUBLE), 0) AS hours,
    coalesce(try_cast(parts.rest AS DOUBLE), 0) AS minutes_past_the_hour,
    coalesce(try_cast(parts.alone AS DOUBLE), 0) AS minutes_alone
FROM (
    SELECT row_id, value_text, regexp_extract(
        regexp_replace(value_text, '[\s\x0b\x85\pZ]', ' ', 'g'),
        '(\d+) *ho?u?r?s? *(\d*)|(\d+) *m',
        ['hours', 'rest', 'alone']
    ) AS parts
    FROM film_fields
    WHERE attribute = 'Running time' AND value_text IS NOT NULL
)
