-- The objects of the scrape files that hold one JSON array of objects.
WITH readable AS (
    SELECT file_id, json_extract(document, '$[*]') AS objects
    FROM (SELECT file_id, try_cast(file_text AS JSON) AS document FROM infobox_files)
    WHERE json_type(document) = 'ARRAY' AND len([item FOR item IN objects IF json_type(item) != 'OBJECT']) = 0
)
SELECT file_id, generate_subscripts(objects, 1)::INT AS record_no, unnest(objects) AS document FROM readable
