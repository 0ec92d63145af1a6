-- uses: pages
SELECT row_id, url, title, attribute_count FROM pages WHERE is_film
