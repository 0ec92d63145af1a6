SELECT
    column_name,
    flag_value,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, flag_value)::INT AS frequency_rank
FROM (
    SELECT 'adult' AS column_name, adult AS flag_value FROM movie_metadata
    UNION ALL
    SELECT 'video', video FROM movie_metadata WHERE adult = 'False'
)
WHERE flag_value IS NOT NULL
GROUP BY column_name, flag_value
