-- uses: dedup_films, money_texts, amounts
SELECT
    row_id,
    max(written) AS value_text,
    max(collapsed) AS collapsed_text,
    max(dollars) FILTER (version = 'collapsed') AS budget,
    max(dollars) FILTER (version = 'uncited') AS budget_uncited
FROM dedup_films
LEFT JOIN (FROM money_texts JOIN amounts USING (row_id, attribute) WHERE attribute = 'Budget') USING (row_id)
GROUP BY row_id
