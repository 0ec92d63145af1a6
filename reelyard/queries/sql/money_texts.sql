-- The money texts of the distinct films: as written, with ranges collapsed, and then without footnote marks.
-- DuckDB's patterns cannot look ahead, so the character after a dash is matched and put back.
-- uses: film_fields
SELECT
    row_id,
    attribute,
    value_text AS written,
    regexp_replace(written, '\$.*[-–—]([^a-z]|$)', '$\1', 'g') AS collapsed,
    regexp_replace(collapsed, '\[\d+\][\s\x0b\x85\pZ]*', '', 'g') AS uncited
FROM film_fields
WHERE attribute IN ('Box office', 'Budget') AND value_text IS NOT NULL
