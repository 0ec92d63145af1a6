-- uses: attributes, pages
SELECT row_id, url FROM attributes JOIN pages USING (row_id) WHERE is_film AND attribute = 'Arabic' AND kind != 'null'
