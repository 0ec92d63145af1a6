WITH cells AS (
    SELECT row_id, column_name, raw_value, nullif(trim(raw_value, ' '), '') AS cell
    FROM (FROM movie_metadata WHERE adult = 'False') UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (id, budget, vote_count, popularity, revenue, runtime, vote_average, release_date)
    )
)
SELECT row_id, column_name, raw_value, CASE WHEN cell IS NULL THEN 'missing' ELSE 'malformed' END AS problem
FROM cells
WHERE CASE
    WHEN cell IS NULL THEN column_name != 'budget'
    WHEN column_name IN ('id', 'budget', 'vote_count')
        THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
    WHEN column_name = 'release_date'
        THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) >= DATE '0001-01-01'
    ELSE regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE))
END IS NOT TRUE
