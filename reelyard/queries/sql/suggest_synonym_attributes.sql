-- uses: attributes, select_film_records, read_infobox_files, delivered_films
WITH pooled AS (
    SELECT [row_id] AS record, attribute, strings FROM attributes JOIN select_film_records USING (row_id)
    UNION ALL
    SELECT [file_id, record_no], attribute, strings
    FROM read_infobox_files JOIN delivered_films USING (file_id, record_no)
),
held AS (FROM (SELECT DISTINCT attribute, trim(unnest(strings), ' ') AS text FROM pooled) WHERE text != ''),
sizes AS (
    SELECT
        attribute,
        count(*) AS record_count,
        (SELECT count(*) FROM held WHERE held.attribute = pooled.attribute) AS value_count
    FROM pooled
    GROUP BY attribute
),
shared AS (
    SELECT a.attribute, b.attribute AS suggested_attribute, count(*) AS shared_values
    FROM held AS a JOIN held AS b USING (text)
    GROUP BY ALL
),
together AS (
    SELECT a.attribute, b.attribute AS suggested_attribute, count(*) AS records
    FROM pooled AS a JOIN pooled AS b USING (record)
    GROUP BY ALL
)
SELECT own.*, suggested_attribute, shared_values, coalesce(records, 0) AS together_count
FROM shared
LEFT JOIN together USING (attribute, suggested_attribute)
JOIN sizes AS own USING (attribute)
JOIN sizes AS other ON other.attribute = suggested_attribute
WHERE other.record_count > own.record_count AND together_count <= own.record_count / 2
QUALIFY row_number() OVER (PARTITION BY own.attribute ORDER BY shared_values DESC, suggested_attribute) = 1
