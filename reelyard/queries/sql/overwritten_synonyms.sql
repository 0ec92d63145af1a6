-- uses: ranked_attributes, select_film_records
SELECT
    row_id,
    lost.attribute AS lost_attribute,
    unified AS target_attribute,
    kept.attribute AS kept_attribute,
    lost.value_text AS lost_text,
    kept.value_text AS kept_text
FROM ranked_attributes AS lost
JOIN ranked_attributes AS kept USING (row_id, unified)
JOIN select_film_records USING (row_id)
WHERE lost.place > 1 AND kept.place = 1
