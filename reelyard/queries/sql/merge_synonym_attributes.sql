-- uses: ranked_attributes, select_film_records
SELECT row_id, unified AS attribute, ranked_attributes.attribute AS source_attribute, value_text
FROM ranked_attributes JOIN select_film_records USING (row_id)
WHERE place = 1
