-- uses: attributes, pages
SELECT attribute, kind, count(*) AS record_count, count(*) FILTER (is_film) AS film_record_count
FROM attributes JOIN pages USING (row_id)
GROUP BY attribute, kind
