-- uses: good_matches, parse_budget, parse_box_office
SELECT *, CASE WHEN old_value IS NULL THEN 'gained' WHEN new_value IS NULL THEN 'lost' ELSE 'changed' END AS outcome
FROM (
    SELECT
        row_id_kaggle, 'budget' AS field, id AS kaggle_id, title_kaggle AS title, value_text,
        budget AS old_value, budget_uncited AS new_value
    FROM good_matches JOIN parse_budget ON row_id = row_id_wiki
    WHERE budget_kaggle = 0
    UNION ALL
    SELECT row_id_kaggle, 'revenue', id, title_kaggle, value_text, parsed.box_office, box_office_upper
    FROM good_matches JOIN parse_box_office AS parsed ON row_id = row_id_wiki
    WHERE revenue = 0
)
WHERE (old_value IS NULL) != (new_value IS NULL) OR abs(old_value - new_value) > 1e-9 * greatest(old_value, new_value)
