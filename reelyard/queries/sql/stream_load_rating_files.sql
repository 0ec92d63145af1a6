-- uses: rating_lines
SELECT
    file_id,
    count(*) FILTER (well_formed) AS loaded_rows,
    count(*) FILTER (NOT well_formed) AS rejected_lines,
    coalesce(sum(rating) FILTER (well_formed), 0) AS rating_sum
FROM rating_files LEFT JOIN rating_lines USING (file_id)
GROUP BY file_id
