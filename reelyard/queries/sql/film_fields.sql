-- The unified attributes of the distinct films.
-- uses: ranked_attributes, dedup_films
SELECT row_id, unified AS attribute, kind, strings, value_text
FROM ranked_attributes SEMI JOIN dedup_films USING (row_id)
WHERE place = 1
