-- uses: dedup_films, money_texts, amounts
SELECT
    row_id,
    max(written) AS value_text,
    max(dollars) FILTER (version = 'written') AS box_office,
    max(dollars) FILTER (version = 'collapsed') AS box_office_upper
FROM dedup_films
LEFT JOIN (FROM money_texts JOIN amounts USING (row_id, attribute) WHERE attribute = 'Box office') USING (row_id)
GROUP BY row_id
