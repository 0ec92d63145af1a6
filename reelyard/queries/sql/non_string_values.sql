-- uses: film_fields
SELECT row_id, attribute, kind, strings
FROM film_fields
WHERE attribute IN ('Box office', 'Budget', 'Release date', 'Running time') AND kind NOT IN ('string', 'null')
