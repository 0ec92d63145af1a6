SELECT * FROM infobox_records ORDER BY row_id DESC OFFSET 5
