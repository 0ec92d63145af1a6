-- uses: match_sources
WITH plotted(comparison, x, y) AS (
    SELECT 'runtime', running_time, runtime FROM match_sources
    UNION ALL SELECT 'budget', budget_wiki, budget_kaggle FROM match_sources
    UNION ALL SELECT 'revenue', box_office, revenue FROM match_sources
    UNION ALL SELECT 'revenue_below_billion', box_office, revenue FROM match_sources WHERE box_office < 1e9
),
points AS (SELECT comparison, round(coalesce(x, 0)) AS x, round(coalesce(y, 0)) AS y FROM plotted),
scaled AS (
    SELECT
        comparison,
        10 * (x - min(x) OVER plot) / nullif(max(x) OVER plot - min(x) OVER plot, 0) AS across,
        10 * (y - min(y) OVER plot) / nullif(max(y) OVER plot - min(y) OVER plot, 0) AS up
    FROM points
    WINDOW plot AS (PARTITION BY comparison)
)
SELECT
    comparison,
    least(floor(coalesce(across, 0)), 9)::INT AS x_bin,
    least(floor(coalesce(up, 0)), 9)::INT AS y_bin,
    count(*) AS pair_count
FROM scaled
GROUP BY ALL
