-- Whether each running-time text fits each plain way of writing minutes.
-- uses: film_fields
SELECT
    row_id,
    value_text,
    unnest(['strict', 'loose']) AS format_name,
    unnest([
        regexp_full_match(value_text, '(?i)\d*[\s\x0b\x85\pZ]*minutes\n?'),
        regexp_matches(value_text, '(?i)^\d*[\s\x0b\x85\pZ]*m')
    ]) AS fits
FROM film_fields
WHERE attribute = 'Running time' AND value_text IS NOT NULL
