-- uses: money_texts, amounts, minutes_checks
SELECT 'box_office' AS check_name, row_id, written AS checked_text
FROM money_texts JOIN amounts USING (row_id, attribute)
WHERE attribute = 'Box office' AND version = 'written' AND NOT narrow_words AND NOT narrow_groups
UNION ALL
SELECT 'budget', row_id, collapsed
FROM money_texts JOIN amounts USING (row_id, attribute)
WHERE attribute = 'Budget' AND version = 'collapsed' AND NOT wide_words AND NOT wide_groups
UNION ALL
SELECT 'running_time_' || format_name, row_id, value_text FROM minutes_checks WHERE NOT fits
