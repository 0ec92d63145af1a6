-- uses: good_matches
WITH numbers(field, x, y) AS (
    SELECT 'runtime', running_time, runtime FROM good_matches
    UNION ALL SELECT 'budget', budget_wiki, budget_kaggle FROM good_matches
    UNION ALL SELECT 'revenue', box_office, revenue FROM good_matches
    UNION ALL SELECT unnest(['runtime', 'budget', 'revenue']), NULL, NULL
)
SELECT
    field,
    count(*) FILTER (y = 0) AS zero_count,
    count(*) FILTER (y = 0 AND x > 0) AS fillable_count,
    count(*) FILTER (x > 0 AND y > 0) AS both_count,
    nullif(corr(x, y) FILTER (x > 0 AND y > 0), 'NaN'::DOUBLE) AS correlation,
    avg(abs(x - y)) FILTER (x > 0 AND y > 0) AS mean_abs_diff,
    median(x / nullif(y, 0)) FILTER (x > 0 AND y > 0) AS median_ratio
FROM numbers
GROUP BY field
