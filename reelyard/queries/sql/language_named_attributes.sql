-- uses: attributes, select_film_records
SELECT attribute, language_code, count(*) AS record_count
FROM attributes JOIN select_film_records USING (row_id) JOIN language_names ON language_name = attribute
GROUP BY attribute, language_code
